"""Municipal result files: manifest matching, cleaned lines, slate columns and facts.

Each declared municipal file is parsed and cleaned on its own (charset,
delimiter, stripped text, missing tokens, empty and repeated lines). The
per-file slate table (allow-listed names present in the header, with their
header position and resolved candidate) is small next to the lines; lines
join it on the file path and pick their count by position, so the reshaping
is one explode per line without any per-file plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotflow.functions.numbers import text_to_double, whole_long
from ballotflow.functions.text import upper_key
from ballotflow.operators.keys import assign_ids, span_bucket
from ballotflow.operators.lineage import cut_lineage
from ballotflow.plans.landing import kept_records, named_files, parse_landing

LANDING_ROOT = "file:/landing/elections/"

# Leading columns of a municipal result file before the slate columns.
LEADING_COLUMNS = 7


def municipal_entries(manifest: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Municipal manifest entries with the landing path of their file."""
    return manifest.where(F.col("election") == "municipal").select(
        "entry_id", "election", "year", "round", "file_name", "allow_list",
        F.concat(F.lit(root), F.col("file_name")).alias("path"))


def commune_of(path: Column, root: str = LANDING_ROOT) -> Column:
    """The folder segment after the landing root: the commune code."""
    return F.substring_index(F.substring(path, len(root) + 1, 1 << 30), "/", 1)


def count_value(text: Column) -> Column:
    """A cleaned count cell as a double (null if missing or not a number)."""
    return text_to_double(text)


def count_problem_text(text: Column) -> Column:
    """Why a cleaned count cell cannot load: 'fraction', 'invalid', 'overflow'; null if it can."""
    d = text_to_double(text)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(d.isNull(), F.lit("invalid"))
            .when((d % F.lit(1.0)) != F.lit(0.0), F.lit("fraction"))
            .when(F.abs(d) > F.lit(2147483647.0), F.lit("overflow")))


@dataclass
class MunicipalInputs:
    """Parsed and cleaned municipal files matched to their manifest entries."""

    entries: DataFrame
    files: DataFrame
    records: DataFrame
    kept_at: str | None = None

    def kept(self) -> DataFrame:
        """Distinct non-empty cleaned lines of every matched file."""
        return self.files.sparkSession.read.parquet(self.kept_at) if self.kept_at else kept_records(self.records)

    def stored(self, path: str) -> MunicipalInputs:
        """The same inputs, with headers and kept lines written below ``path``, so that several steps need one parse."""
        headers, lines = f"{path}/headers", f"{path}/lines"
        self.files.write.parquet(headers)
        self.kept().write.parquet(lines)
        return replace(self, files=self.files.sparkSession.read.parquet(headers), kept_at=lines)

    def entry_files(self) -> DataFrame:
        """Matched entries with their file's header names (one row per entry)."""
        return self.entries.join(self.files, "path")

    def slates(self) -> DataFrame:
        """Allow-listed names present in a file's snake headers, in allow-list order.

        Columns: entry_id, path, year, round, allow_pos, name, position, label.
        """
        ef = self.entry_files()
        ex = ef.select("entry_id", "path", "year", "round", "snake_names",
                       F.posexplode(F.array_distinct(F.coalesce("allow_list", F.array().cast("array<string>"))))
                       .alias("allow_pos", "name"))
        ex = ex.withColumn("position", F.array_position("snake_names", F.col("name")).cast("int"))
        return ex.where(F.col("position") > 0).select(
            "entry_id", "path", "year", "round", (F.col("allow_pos") + 1).alias("allow_pos"), "name",
            "position", upper_key("name").alias("label"))

    def count_columns(self) -> DataFrame:
        """Every column after the leading ones: entry_id, path, position, raw, name, snake name, label."""
        ef = self.entry_files()
        ex = ef.select("entry_id", "path", "year", "round", "allow_list",
                       F.posexplode(F.arrays_zip("header", "names", "snake_names")).alias("p", "h"))
        return ex.where(F.col("p") >= LEADING_COLUMNS).select(
            "entry_id", "path", "year", "round", "allow_list", (F.col("p") + 1).cast("int").alias("position"),
            F.col("h.header").alias("raw_name"), F.col("h.names").alias("name"),
            F.col("h.snake_names").alias("column_name"), upper_key(F.col("h.snake_names")).alias("label"))


def municipal_inputs(raw: DataFrame, manifest: DataFrame, root: str = LANDING_ROOT) -> MunicipalInputs:
    """Parse the landing files that municipal entries declare."""
    entries = municipal_entries(manifest, root)
    matched = raw.join(entries.select("path").distinct(), "path", "left_semi")
    land = parse_landing(matched)
    return MunicipalInputs(entries, named_files(land.files), land.records)


def slate_facts(m: MunicipalInputs, resolved: DataFrame) -> DataFrame:
    """Cells of kept lines in resolved slate columns, with ``problem`` for counts that cannot load.

    ``resolved`` is (key, candidat_id, nom, prenom) for keys with an id.
    """
    slates = m.slates().join(resolved.withColumnRenamed("key", "label"), "label")
    cells = m.kept().join(slates, "path")
    value = F.col("values")[F.col("position") - 1]
    return cells.select("entry_id", "path", "year", "round", "allow_pos", "name", "line", "candidat_id", "nom",
                        "prenom", count_value(value).alias("nb_voix"), count_problem_text(value).alias("problem"))


def municipal_fact_rows(cells: DataFrame) -> DataFrame:
    """Loadable slate facts without ids, for totals that do not need the numbering."""
    return cells.where(F.col("problem").isNull()).select(
        "nom", "prenom", F.col("nb_voix").cast("int").alias("nb_voix"), F.col("round").cast("int").alias("num_tour"),
        F.col("year").cast("int").alias("annee"), F.col("candidat_id").cast("long"))


def number_municipal(cells: DataFrame, start: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """Loadable slate cells numbered by entry_id, allow-list position, line; ``keep`` names further columns to return."""
    # Numbering reads the cells twice; the files behind them are parsed once.
    ok = cut_lineage(cells.where(F.col("problem").isNull()).select(
        "entry_id", "allow_pos", "line", "nom", "prenom", "nb_voix", "round", "year", "candidat_id", *[k for k in keep if k != "entry_id"]))
    numbered = assign_ids(ok, ["entry_id", "allow_pos", "line"],
                          [F.col("entry_id"), F.col("allow_pos"), span_bucket("line")], start=start)
    return numbered.select("id", "nom", "prenom", F.col("nb_voix").cast("int").alias("nb_voix"),
                           F.col("round").cast("int").alias("num_tour"), F.col("year").cast("int").alias("annee"),
                           F.col("candidat_id").cast("long"), *keep)


def line_cells(m: MunicipalInputs) -> DataFrame:
    """Every count cell (columns after the leading ones) of kept lines, whole-number count or null."""
    cols = m.count_columns()
    cells = m.kept().join(cols, "path")
    value = F.col("values")[F.col("position") - 1]
    d = count_value(value)
    return cells.select("entry_id", "path", "year", "round", "allow_list", "line", "position", "raw_name", "name",
                        "column_name", "label", F.col("values")[0].alias("station_label"),
                        whole_long(d).alias("whole"), d.alias("number"))


def named_column_values(m: MunicipalInputs, name: str) -> DataFrame:
    """Whole-number values of the column ``name`` (by normalised name) on kept lines."""
    ef = m.entry_files().select("entry_id", "path", "year", "round",
                                F.array_position("names", F.lit(name)).cast("int").alias("_pos"))
    ef = ef.where(F.col("_pos") > 0)
    cells = m.kept().join(ef, "path")
    return cells.select("entry_id", "path", "year", "round", "line",
                        whole_long(count_value(F.col("values")[F.col("_pos") - 1])).alias(name))


