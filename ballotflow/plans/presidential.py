"""Presidential returns: layout per source, cleaning, reshaping and fact rows.

The returns table is the union, by column name, of every presidential file.
The manifest says, per source, which header field sits in which column. The
few presidential entries are metadata and are read to the driver once; from
them one plan is built that scans the returns a single time: each row picks
its own source's columns through a ``CASE`` on its entry, so no per-source
scan or union is needed. Label resolution happens on the small table of
(source, column) labels and is broadcast to the rows; its size is bounded by
the manifest headers, not by the data.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ballotflow.functions.numbers import count_problem
from ballotflow.functions.text import REPLACEMENT_CHAR, UNICODE_WHITESPACE, upper_key
from ballotflow.operators.boundary import evaluate_once
from ballotflow.operators.keys import assign_ids, span_bucket
from ballotflow.operators.lineage import cut_lineage

# Header fields that are never candidate counts when a source has no count prefix.
NON_CANDIDATE_FIELDS = (
    "bureau vote", "bureaux", "bureau", "nom bureau vote", "circonscription", "inscrits", "abstentions",
    "votants_urne", "votants_emarg", "blancs", "nuls", "exprimes", "geo shape", "geo_point_2d",
)

def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A backquoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# Tasks that collapse repeated lines, for each one that reads lines: held in memory, lines take several times their stored size.
GROUPING_TASKS = 4


def grouping_tasks(returns: DataFrame) -> int:
    """Tasks that group the lines of ``returns``: more for a larger table."""
    return GROUPING_TASKS * max(returns.rdd.getNumPartitions(), 1)


# Broadcast the (source, column) label table only up to this many rows.
MAX_BROADCAST_LABELS = 1_000_000


@dataclass
class Source:
    """One declared presidential file."""

    entry_id: int
    year: int
    round: int
    file_name: str
    station_column: str | None
    count_prefix: str | None
    header: list[str]
    columns: list[str]
    physical: set[str] = field(default_factory=set)

    def column_of(self, field_name: str) -> str | None:
        """The returns column holding ``field_name``, if the file has that field."""
        for h, c in zip(self.header, self.columns):
            if h == field_name and c in self.physical:
                return c
        return None

    def candidate_fields(self) -> list[tuple[int, str, str, str | None]]:
        """(position, header field, match label, column) of each candidate column, in header order."""
        out = []
        for pos, (h, c) in enumerate(zip(self.header, self.columns), start=1):
            if self.count_prefix:
                if not h.startswith(self.count_prefix):
                    continue
                label = h[len(self.count_prefix):].replace("_", " ")
            else:
                if h in NON_CANDIDATE_FIELDS:
                    continue
                label = h
            out.append((pos, h, label, c if c in self.physical else None))
        return out


class Layout:
    """The presidential sources of a manifest, and column expressions over the returns."""

    def __init__(self, manifest: DataFrame, returns: DataFrame):
        physical = set(returns.columns)
        rows = (manifest.where(F.col("election") == "presidential")
                .select("entry_id", "year", "round", "file_name", "station_column", "count_prefix",
                        "header", "columns").orderBy("entry_id").collect())
        self.sources = [Source(r.entry_id, r.year, r.round, r.file_name, r.station_column, r.count_prefix,
                               list(r.header or []), list(r.columns or []), physical) for r in rows]
        self.string_columns = {f.name for f in returns.schema.fields if isinstance(f.dataType, StringType)}

    def only(self, sources: Sequence[Source]) -> Layout:
        """The layout of some of the sources."""
        part = copy.copy(self)
        part.sources = list(sources)
        return part

    def entries(self, spark: SparkSession) -> DataFrame:
        """(entry_id, source_file, annee, num_tour) of the presidential sources."""
        schema = StructType([StructField("entry_id", LongType()), StructField("source_file", StringType()),
                             StructField("annee", IntegerType()), StructField("num_tour", IntegerType())])
        return spark.createDataFrame([(s.entry_id, s.file_name, s.year, s.round) for s in self.sources], schema)

    def sources_of_round(self, number: int) -> list[list[int]]:
        """Entry ids of the sources of a round, in lists that hold one source at most of each year."""
        years: dict[int, list[int]] = {}
        for s in self.sources:
            if s.round == number:
                years.setdefault(s.year, []).append(s.entry_id)
        return [[i for i in ids if i is not None] for ids in zip_longest(*years.values())]

    def _by_entry(self, pick) -> str | None:
        """SQL ``CASE`` over ``entry_id`` of the per-source SQL fragments ``pick`` returns.

        Built as one SQL text so that a wide layout costs one parse, not one
        call per branch.
        """
        branches = [f"WHEN entry_id = {s.entry_id} THEN {frag}" for s in self.sources
                    if (frag := pick(s)) is not None]
        return f"CASE {' '.join(branches)} END" if branches else None

    def _cell(self, column: str | None) -> str | None:
        if column is None:
            return None
        ident = sql_ident(column)
        if column in self.string_columns:
            return f"btrim(replace({ident}, {sql_string(REPLACEMENT_CHAR)}, ''), {sql_string(UNICODE_WHITESPACE)})"
        return ident

    def field_value(self, field_name: str, dtype: str | None = None) -> Column:
        """The value of a header field in each row's own source (null where absent)."""
        sql = self._by_entry(lambda s: self._cell(s.column_of(field_name)))
        expr = F.expr(sql) if sql else F.lit(None)
        return expr.cast(dtype) if dtype else expr

    def station(self) -> Column:
        """The entry's station field, stripped and rid of U+FFFD."""
        sql = self._by_entry(lambda s: self._cell(s.column_of(s.station_column)) if s.station_column else None)
        return (F.expr(sql) if sql else F.lit(None)).cast("string")

    def member_columns(self) -> list[str]:
        """Every returns column that some source declares."""
        seen: list[str] = []
        for s in self.sources:
            for c in s.columns:
                if c in s.physical and c not in seen:
                    seen.append(c)
        return seen

    def cleaned_member(self, column: str) -> Column:
        """A returns column, cleaned if text, and null on rows of sources that do not declare it."""
        of = [str(s.entry_id) for s in self.sources if column in s.columns]
        return F.expr(f"CASE WHEN entry_id IN ({', '.join(of)}) THEN {self._cell(column)} END") if of else F.lit(None).cast("string")

    def candidate_cells(self) -> Column:
        """Array of (position, column_name, nb_voix) for the row's candidate columns."""
        def cells(s: Source):
            items = [f"named_struct('position', {pos}, 'column_name', {sql_string(h)}, 'nb_voix', "
                     f"{f'try_cast({sql_ident(c)} AS DOUBLE)' if c else 'CAST(NULL AS DOUBLE)'})"
                     for pos, h, _, c in s.candidate_fields()]
            return f"array({', '.join(items)})" if items else None
        sql = self._by_entry(cells)
        empty = F.array().cast("array<struct<position:int,column_name:string,nb_voix:double>>")
        return empty if sql is None else F.coalesce(F.expr(sql), empty)

    def label_count(self) -> int:
        """Number of (source, candidate column) pairs: the size of the label table."""
        return sum(len(s.candidate_fields()) for s in self.sources)

    def labels(self, spark: SparkSession) -> DataFrame:
        """(entry_id, position, column_name, label, place) of every candidate column, label upper-cased later.

        ``place`` is the column's index in ``candidate_cells``.
        """
        schema = StructType([StructField("entry_id", LongType()), StructField("position", IntegerType()),
                             StructField("column_name", StringType()), StructField("label", StringType()),
                             StructField("place", IntegerType())])
        rows = [(s.entry_id, pos, h, lab, i) for s in self.sources for i, (pos, h, lab, _) in enumerate(s.candidate_fields())]
        return spark.createDataFrame(rows, schema).withColumn("label", upper_key("label"))


def with_entries(returns: DataFrame, layout: Layout, spark: SparkSession) -> DataFrame:
    """Returns rows tagged with their entry (entry_id, annee, num_tour); undeclared files drop out."""
    if len(layout.sources) == 1:
        s = layout.sources[0]
        return returns.where(F.col("source_file") == s.file_name).withColumns({
            "entry_id": F.lit(s.entry_id).cast("long"), "annee": F.lit(s.year).cast("int"), "num_tour": F.lit(s.round).cast("int")})
    entries = layout.entries(spark)
    # The declared file names are metadata: as an IN filter they reach the scan,
    # so row groups of undeclared sources are skipped before the join.
    files = sorted({s.file_name for s in layout.sources})
    return returns.where(F.col("source_file").isin(files)).join(F.broadcast(entries), "source_file")


def place_columns(layout: Layout) -> set[str]:
    """The text columns that hold a line's station or constituency."""
    return {s.column_of(f) for s in layout.sources for f in (s.station_column, "circonscription") if f} & layout.string_columns


def kept_rows(returns: DataFrame, layout: Layout, spark: SparkSession) -> DataFrame:
    """Rows kept by cleaning: text stripped and rid of U+FFFD, repeats collapsed.

    Rows of one source equal in all of that source's columns count once; the
    lowest line_no is kept, and ``copies`` tells how many rows it stands for. Rows are dealt out by a
    checksum before they are grouped, so a task that reads the returns holds none of them. Numbers and
    short texts are compared as they are, which takes least memory; long texts are compared by a checksum
    of their own, and those that no later step reads are left behind.
    """
    tagged = with_entries(returns, layout, spark)
    members = layout.member_columns()
    entry = ["entry_id", "source_file", "annee", "num_tour"]
    # Adding 0.0 makes -0.0 the same as 0.0.
    decimal = {c for c, kind in returns.dtypes if kind in ("double", "float")}
    cleaned = tagged.select(*entry, "line_no", *[
        (layout.cleaned_member(c) + F.lit(0.0) if c in decimal else layout.cleaned_member(c)).alias(c) for c in members])
    # Spark would sort the rows to take a text from a group, so only long texts are taken that way.
    long_texts = [c for c in members if c in layout.string_columns - place_columns(layout)]
    keys = [F.col(f"`{c}`") for c in members if c not in long_texts]
    texts = F.to_json(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(long_texts)])) if long_texts else F.lit("")
    dealt = (cleaned.withColumn("_texts", F.unhex(F.sha2(texts, 256))).withColumn("_sum", F.xxhash64("entry_id", "_texts", *keys))
             .repartition(grouping_tasks(returns), "_sum"))
    grouped = dealt.groupBy("_sum", "_texts", *entry, *keys).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"), *[F.first(F.col(f"`{c}`")).alias(c) for c in long_texts])
    return grouped.drop("_sum", "_texts")


def resolved_label_table(layout: Layout, spark: SparkSession, index: DataFrame, candidates: DataFrame) -> DataFrame:
    """(entry_id, position, column_name, place, label, candidat_id, nom, prenom) for every candidate column."""
    labels = layout.labels(spark)
    named = index.join(candidates.select(F.col("id").alias("candidat_id"), "nom", "prenom"), "candidat_id", "left")
    return labels.join(named.withColumnRenamed("key", "label"), "label", "left")


def _label_join(cells: DataFrame, table: DataFrame, rows: int) -> DataFrame:
    small = table.select("entry_id", "position", "label", "candidat_id", "nom", "prenom")
    if rows <= MAX_BROADCAST_LABELS:
        small = F.broadcast(small)
    return cells.join(small, ["entry_id", "position"], "left")


def unpivot_cells(rows: DataFrame, layout: Layout, labels: DataFrame, station: bool = True,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (row, candidate column) of its source, nulls kept, with its label and id.

    ``extra`` carries further row-level values (for example the valid votes)
    onto every cell, so later steps need no join back to the rows.
    """
    cols = ["entry_id", "source_file", "annee", "num_tour", "line_no"]
    extra = dict(extra or {})
    if station:
        extra = {"station": layout.station(), **extra}
    base = rows.select(*cols, *[e.alias(n) for n, e in extra.items()],
                       F.explode(layout.candidate_cells()).alias("cell"))
    base = base.select(*cols, *extra.keys(), "cell.position", "cell.column_name", "cell.nb_voix")
    return _label_join(base, labels, layout.label_count())


def fact_cells(kept: DataFrame, layout: Layout, labels: DataFrame,
               extra: dict[str, Column] | None = None) -> DataFrame:
    """Resolved cells of kept rows, with ``problem`` set for counts that cannot load."""
    cells = unpivot_cells(kept, layout, labels, extra=extra).where(F.col("candidat_id").isNotNull())
    return cells.withColumn("problem", count_problem("nb_voix"))


def line_votes(kept: DataFrame, layout: Layout, columns: DataFrame, key: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Kept lines with ``votes``: an array of (``key``, votes), the counts of each key that load added up.

    ``columns`` has the ``entry_id``, ``place`` and ``key`` of the candidate columns that count. All
    counts of a line stand in one row, so they are added up there and are never dealt out. A key is
    left out if none of its counts loads; its votes are null if those that load are all missing.
    Lines of a source without such columns have null instead of an array.
    """
    places = columns.groupBy("entry_id", key).agg(F.collect_list("place").alias("places"))
    # One row for each source, as wide as its header.
    groups = F.broadcast(places.groupBy("entry_id").agg(F.collect_list(F.struct(key, "places")).alias("_groups")))
    fields = {"station": layout.station(), **(extra or {})}
    cols = ["entry_id", "source_file", "annee", "num_tour", "line_no"]
    rows = kept.select(*kept.columns, *[e.alias(f"_{n}") for n, e in fields.items()])
    cells = evaluate_once(rows, [*cols, *[F.col(f"_{n}").alias(n) for n in fields]], _cells=layout.candidate_cells())

    def total(group: Column) -> Column:
        loaded = F.filter(F.transform(group["places"], lambda i: F.get("_cells", i)["nb_voix"]), lambda n: count_problem(n).isNull())
        votes = F.aggregate(loaded, F.lit(None).cast("double"), lambda t, n: F.coalesce(t + n, t, n))
        return F.when(F.size(loaded) > 0, F.struct(group[key].alias(key), votes.alias("votes")))

    lines = cells.join(groups, "entry_id", "left")
    return evaluate_once(lines, [*cols, *fields], votes=F.filter(F.transform("_groups", total), lambda v: v.isNotNull()))


def fact_rows(cells: DataFrame) -> DataFrame:
    """Loadable fact rows without ids, for totals that do not need the numbering."""
    return cells.where(F.col("problem").isNull()).select(
        "nom", "prenom", F.col("nb_voix").cast("int").alias("nb_voix"), F.col("num_tour").cast("int"),
        F.col("annee").cast("int"), F.col("candidat_id").cast("long"))


def number_facts(cells: DataFrame) -> DataFrame:
    """Fact rows numbered 1..n by entry_id, column position, line_no."""
    ok = cells.where(F.col("problem").isNull())
    numbered = assign_ids(ok, ["entry_id", "position", "line_no"],
                          [F.col("entry_id"), F.col("position"), span_bucket("line_no")])
    return numbered.select("id", "nom", "prenom", F.col("nb_voix").cast("int").alias("nb_voix"),
                           F.col("num_tour").cast("int"), F.col("annee").cast("int"),
                           F.col("candidat_id").cast("long"))


@dataclass
class PresidentialInputs:
    """The presidential tables and the layout built from the manifest."""

    returns: DataFrame
    layout: Layout
    labels: DataFrame
    spark: SparkSession
    kept_at: str | None = None

    def kept(self) -> DataFrame:
        return self.spark.read.parquet(self.kept_at) if self.kept_at else kept_rows(self.returns, self.layout, self.spark)

    def grouping_tasks(self) -> int:
        return grouping_tasks(self.returns)

    def stored(self, path: str) -> PresidentialInputs:
        """The same inputs, with kept lines written to ``path``, so that several steps can read them.

        Of the texts, only those that say where a line belongs are written.
        """
        kept = self.kept()
        places = place_columns(self.layout)
        texts = self.layout.string_columns - places
        kept.select(*[F.col(f"`{c}`") for c in kept.columns if c == "source_file" or c not in texts]).write.parquet(path)
        return replace(self, kept_at=path)

    def tagged(self) -> DataFrame:
        return with_entries(self.returns, self.layout, self.spark)

    def loaded_cells(self, **extra: Column) -> DataFrame:
        """Resolved cells that load as facts: repeated rows once, rejected counts out.

        Keyword arguments name row-level values to carry onto each cell.
        """
        return fact_cells(self.kept(), self.layout, self.labels, extra).where(F.col("problem").isNull())

    def of_round(self, number: int) -> PresidentialInputs:
        """The inputs of one round only, so that no lines of the other are read."""
        return replace(self, layout=self.layout.only([s for s in self.layout.sources if s.round == number]))

    def by_source(self) -> list[PresidentialInputs]:
        """One set of inputs for each source, unless lines are stored already.

        A source has a fraction of the table's columns. Plans over all of them at once get so long
        that Java leaves them uncompiled, which costs more time than a scan for each source.
        """
        if self.kept_at or not self.layout.sources:
            return [self]
        return [replace(self, layout=self.layout.only([s])) for s in self.layout.sources]

    def bloc_votes(self, blocs: DataFrame) -> DataFrame:
        """Kept lines with their ``station`` and ``votes``: an array of (bloc, votes), by the (candidat_id, bloc) of ``blocs``."""
        # One row for each candidate column, looked up once for all sources.
        resolved = cut_lineage(self.labels.where(F.col("candidat_id").isNotNull()).join(blocs, "candidat_id", "left"))
        return reduce(DataFrame.unionByName, [line_votes(p.kept(), p.layout, resolved, "bloc") for p in self.by_source()])

    def candidate_votes(self, **extra: Column) -> DataFrame:
        """Kept lines with their ``station`` and ``votes``: an array of (candidat_id, votes), none of them null."""
        resolved = self.labels.where(F.col("candidat_id").isNotNull())
        lines = line_votes(self.kept(), self.layout, resolved, "candidat_id", extra)
        return lines.withColumn("votes", F.filter("votes", lambda v: v["votes"].isNotNull()))


def presidential_inputs(spark: SparkSession, returns: DataFrame, manifest: DataFrame,
                        index: DataFrame, candidates: DataFrame) -> PresidentialInputs:
    layout = Layout(manifest, returns)
    labels = resolved_label_table(layout, spark, index, candidates)
    if layout.label_count() <= MAX_BROADCAST_LABELS:
        # One row per (source, candidate column): bounded by the manifest
        # headers, so it is resolved once and carried as a local table.
        labels = spark.createDataFrame(labels.collect(), labels.schema)
    return PresidentialInputs(returns, layout, labels, spark)
