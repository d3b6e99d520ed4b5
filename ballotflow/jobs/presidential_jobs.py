"""Jobs over the presidential returns: facts, reshaping, checks and station analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.functions.numbers import count_problem, safe_ratio
from ballotflow.functions.text import strip_unicode
from ballotflow.jobs.common import read_table
from ballotflow.operators.lineage import cut_lineage
from ballotflow.operators.medians import SORTED_VALUES, with_median_deviation
from ballotflow.plans import dimensions as dims
from ballotflow.plans import presidential as pres

# Salt buckets for per-candidate top-k: each (source, candidate) group is cut
# into this many pieces, ranked piecewise, and only the piece winners meet.
TOP_K_SALT = 64


def light_candidates(roster: DataFrame) -> DataFrame:
    """Candidate ids with nom and prenom, without the party lookup."""
    return dims.roster_with_ids(roster).select("id", F.col("last_name").alias("nom"),
                                               F.col("first_name").alias("prenom"))


def presidential(spark: SparkSession, tables_dir: str) -> pres.PresidentialInputs:
    """Presidential returns with their layout and resolved column labels."""
    roster = read_table(spark, tables_dir, "candidate_roster")
    index = dims.candidate_alias_index(roster, read_table(spark, tables_dir, "alias_overrides"))
    return pres.presidential_inputs(spark, read_table(spark, tables_dir, "presidential_returns"),
                                    read_table(spark, tables_dir, "file_manifest"), index,
                                    light_candidates(roster))


def presidential_results(spark: SparkSession, tables_dir: str, p: pres.PresidentialInputs | None = None) -> DataFrame:
    """One fact row per kept station line and resolved candidate, numbered across sources."""
    p = p or presidential(spark, tables_dir)
    return pres.number_facts(pres.fact_cells(p.kept(), p.layout, p.labels))


def rejected_presidential_counts(spark: SparkSession, tables_dir: str, p: pres.PresidentialInputs | None = None) -> DataFrame:
    """Resolved cells of kept lines whose count is fractional, negative or too large."""
    p = p or presidential(spark, tables_dir)
    cells = pres.fact_cells(p.kept(), p.layout, p.labels)
    return cells.where(F.col("problem").isNotNull()).select(
        "source_file", "line_no", "column_name", "candidat_id", "nb_voix", F.col("problem").alias("reason"))


def unpivot_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row x candidate column of its source, with station, label and id; nulls kept."""
    p = presidential(spark, tables_dir)
    cells = pres.unpivot_cells(p.tagged(), p.layout, p.labels)
    return cells.select("source_file", "line_no", "station", "column_name", "label",
                        F.col("candidat_id").cast("long"), "nb_voix")


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate-column cells that cannot be stored as integer vote counts."""
    p = presidential(spark, tables_dir)
    cells = pres.unpivot_cells(p.tagged(), p.layout, p.labels, station=False)
    return cells.select("source_file", "line_no", "column_name", F.col("nb_voix").alias("value"),
                        count_problem("nb_voix").alias("reason")).where(F.col("reason").isNotNull())


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station keys of a source that are null or held by several rows, exact repeats told apart."""
    p = presidential(spark, tables_dir)
    rows = p.tagged().withColumn("station", p.layout.station())
    station_cols = {s.column_of(s.station_column) for s in p.layout.sources if s.station_column}
    compared = [(F.col("station"), "string") if c in station_cols else (F.col(f"`{c}`"), kind)
                for c, kind in p.returns.dtypes if c not in ("line_no", "source_file")]
    # Rows are told apart by a checksum, which takes far less memory than they do; adding 0.0 makes -0.0 the same as 0.0.
    plain = [c if t == "string" else c + F.lit(0.0) for c, t in compared]
    version = F.unhex(F.sha2(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(plain)])), 256))
    g = rows.groupBy("source_file", "station").agg(F.count(F.lit(1)).alias("occurrences"),
                                                   F.count_distinct(version).alias("versions"))
    return g.where(F.col("station").isNull() | (F.col("occurrences") > 1))


def station_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout, blank and spoilt rates of every kept station line."""
    p = presidential(spark, tables_dir)
    lay = p.layout
    rows = p.kept().select("source_file", "line_no", lay.station().alias("station"),
                           lay.field_value("inscrits", "double").alias("inscrits"),
                           lay.field_value("votants_urne", "double").alias("_v"),
                           lay.field_value("blancs", "double").alias("_b"),
                           lay.field_value("nuls", "double").alias("_n"))
    return rows.select("source_file", "line_no", "station", "inscrits",
                       safe_ratio("_v", "inscrits").alias("turnout"), safe_ratio("_b", "_v").alias("blank_rate"),
                       safe_ratio("_n", "_v").alias("spoilt_rate"))


def turnout_by_constituency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered, voters and turnout per source and constituency (skewed sizes)."""
    p = presidential(spark, tables_dir)
    lay = p.layout
    rows = p.kept().select("source_file", lay.field_value("circonscription", "string").alias("circonscription"),
                           lay.station().alias("station"), lay.field_value("inscrits", "double").alias("i"),
                           lay.field_value("votants_urne", "double").alias("v"))
    both = F.col("i").isNotNull() & F.col("v").isNotNull()
    g = rows.groupBy("source_file", "circonscription").agg(
        F.count_distinct("station").alias("stations"), F.sum("i").alias("registered"),
        F.sum("v").alias("voters"), F.sum(F.when(both, F.col("v"))).alias("_v2"),
        F.sum(F.when(both, F.col("i"))).alias("_i2"))
    return g.select("source_file", "circonscription", "stations", "registered", "voters",
                    safe_ratio("_v2", "_i2").alias("turnout"))


def station_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading candidate of every station line and its margin over the runner-up."""
    lines = presidential(spark, tables_dir).candidate_votes()
    ranked = lines.select("source_file", "line_no", "station", F.sort_array(F.transform("votes", lambda v: F.struct(
        (-v["votes"]).alias("neg"), v["candidat_id"].alias("candidat_id")))).alias("r")).where(F.size("r") > 0)
    first, second = F.col("r")[0], F.try_element_at("r", F.lit(2))
    return ranked.select("source_file", "line_no", "station", first["candidat_id"].cast("long").alias("winner_id"),
                         (-first["neg"]).alias("votes"),
                         F.when(second.isNull(), -first["neg"]).otherwise(second["neg"] - first["neg"]).alias("margin"))


def constituency_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates ranked by votes within each source and constituency; ties share a rank."""
    p = presidential(spark, tables_dir)
    cells = p.loaded_cells(circonscription=p.layout.field_value("circonscription", "string"))
    g = cells.groupBy("source_file", "circonscription", "candidat_id").agg(F.sum("nb_voix").alias("votes"))
    grp = Window.partitionBy("source_file", "circonscription")
    total = F.sum("votes").over(grp)
    return g.select("source_file", "circonscription", F.col("candidat_id").cast("long"), "votes",
                    F.rank().over(grp.orderBy(F.desc("votes"))).cast("int").alias("rank"),
                    safe_ratio(F.col("votes"), total).alias("share"))


def line_shares(p: pres.PresidentialInputs, **extra) -> DataFrame:
    """Kept lines with ``shares``: an array of (candidat_id, share of valid votes), empty without a usable count."""
    lines = p.candidate_votes(exprimes=p.layout.field_value("exprimes", "double"), **extra)
    valid = F.col("exprimes")
    shares = F.transform("votes", lambda v: F.struct(v["candidat_id"].cast("long").alias("candidat_id"), (v["votes"] / valid).alias("share")))
    none = F.array().cast("array<struct<candidat_id:bigint,share:double>>")
    return lines.withColumn("shares", F.coalesce(F.when(valid != 0, shares), none)).drop("votes", "exprimes")


def station_measures(p: pres.PresidentialInputs) -> DataFrame:
    """Turnout and candidate shares of all kept lines: one row for each measure that has a value, from one pass over the lines."""
    lay = p.layout
    lines = line_shares(p, circonscription=lay.field_value("circonscription", "string"), turnout=safe_ratio(
        lay.field_value("votants_urne", "double"), lay.field_value("inscrits", "double")))
    turnout = F.struct(F.lit("turnout").alias("measure"), F.lit(None).cast("long").alias("candidat_id"), F.col("turnout").alias("value"))
    shares = F.transform("shares", lambda s: F.struct(F.lit("share").alias("measure"), s["candidat_id"].alias("candidat_id"), s["share"].alias("value")))
    each = lines.select("source_file", "line_no", "station", "circonscription", F.inline(F.concat(F.array(turnout), shares)))
    return each.where(F.col("value").isNotNull())


def candidate_top_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each source and candidate, the k station lines with the highest vote share.

    A (source, candidate) group spans a whole source, so it is cut into salted pieces. The
    k-th highest of the pieces' best shares is reached by at least k lines, so lower ones are
    left out before anything is sorted; the others, many if shares are equal, are ranked in
    pieces first. The top k of the union of piece winners is the exact top k.
    """
    p = presidential(spark, tables_dir)
    order = [F.desc("share"), F.asc_nulls_last("station"), F.asc("line_no")]
    # Read twice: for the best shares, and for the lines that reach them.
    lines = cut_lineage(line_shares(p).select("source_file", "station", "line_no", "shares"))
    s = lines.select("source_file", "station", "line_no", F.inline("shares")).withColumn(
        "_salt", F.pmod(F.xxhash64("line_no"), F.lit(TOP_K_SALT)))
    best = s.groupBy("source_file", "candidat_id", "_salt").agg(F.max("share").alias("_least"))
    nth = F.row_number().over(Window.partitionBy("source_file", "candidat_id").orderBy(F.desc("_least")))
    # One row at most for each source and candidate.
    least = F.broadcast(best.withColumn("_r", nth).where(F.col("_r") == k).select("source_file", "candidat_id", "_least"))
    s = s.join(least, ["source_file", "candidat_id"], "left").where(F.col("_least").isNull() | (F.col("share") >= F.col("_least")))
    piece = Window.partitionBy("source_file", "candidat_id", "_salt").orderBy(*order)
    s = s.withColumn("_r", F.row_number().over(piece)).where(F.col("_r") <= k)
    whole = Window.partitionBy("source_file", "candidat_id").orderBy(*order)
    s = s.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
    return s.select("source_file", F.col("candidat_id").cast("long"), F.col("rank").cast("int"), "station",
                    "line_no", "share")


def station_outliers(spark: SparkSession, tables_dir: str, limit: float = 5.0, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """Station lines whose turnout or a candidate's share lies far outside their constituency.

    Far is more than ``limit`` times the median absolute deviation, which a few wrong lines
    don't move. Groups in which most lines agree exactly have no deviation and give no rows.
    """
    values = cut_lineage(station_measures(presidential(spark, tables_dir)))
    judged = with_median_deviation(values, ["source_file", "circonscription", "measure", "candidat_id"], "value", sorted_values)
    far = (F.col("mad") > 0) & (F.abs(F.col("value") - F.col("median")) > limit * F.col("mad"))
    return judged.where(far).select("source_file", "line_no", "measure", "candidat_id", "station", "circonscription", "value", "median",
                                    ((F.col("value") - F.col("median")) / F.col("mad")).alias("deviation"))


def station_rounds(p: pres.PresidentialInputs) -> DataFrame:
    """(annee, station, first, second): the candidate shares of both rounds, for stations that have some in each.

    When a station has several lines in a source, its first kept line counts. Lines are dealt
    out by station to as many tasks as collapse repeated lines, so that a task holds no more of
    them in a larger table, and one aggregation finds both rounds.
    """
    lines = line_shares(p).where(F.col("station").isNotNull()).select(
        "entry_id", "annee", "station", "line_no", "shares").repartition(p.grouping_tasks(), "station")
    none = F.array().cast("array<struct<candidat_id:bigint,share:double>>")
    rounds = {"first": p.layout.sources_of_round(1), "second": p.layout.sources_of_round(2)}
    both = lines.groupBy("annee", "station").agg(F.count("*").alias("_lines"), *[
        F.min_by("shares", F.when(F.col("entry_id").isin(ids), F.col("line_no"))).alias(f"_{name}_{i}")
        for name, found in rounds.items() for i, ids in enumerate(found)])
    shares = [F.concat(none, *[F.coalesce(f"_{name}_{i}", none) for i in range(len(found))]).alias(name) for name, found in rounds.items()]
    return both.select("annee", "station", *shares).where((F.size("first") > 0) & (F.size("second") > 0))


def round_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each candidate's station share between round 1 and round 2 of a year."""
    stations = station_rounds(presidential(spark, tables_dir))
    each = stations.select("annee", "station", "second", F.inline("first").alias("candidat_id", "share_1"))
    out = each.select("annee", "station", "candidat_id", "share_1", F.explode(F.filter(
        "second", lambda s: s["candidat_id"] == F.col("candidat_id"))["share"]).alias("share_2"))
    return out.withColumn("swing", F.col("share_2") - F.col("share_1"))


def station_consistency_checks(spark: SparkSession, tables_dir: str, p: pres.PresidentialInputs | None = None) -> DataFrame:
    """Station lines whose counts do not add up; every row, repeats included."""
    p = p or presidential(spark, tables_dir)
    lay = p.layout
    rows = p.tagged()

    def has(fields):
        ok = [s.entry_id for s in lay.sources if all(s.column_of(f) is not None for f in fields)]
        return F.col("entry_id").isin(ok) if ok else F.lit(False)

    v = {f: lay.field_value(f, "double") for f in
         ("blancs", "nuls", "exprimes", "votants_urne", "abstentions", "votants_emarg", "inscrits")}
    cand_sum = F.aggregate(lay.candidate_cells(), F.lit(0.0),
                           lambda acc, c: acc + F.coalesce(c["nb_voix"], F.lit(0.0)))
    checks = F.array(
        F.when(has(["blancs", "nuls", "exprimes", "votants_urne"]) & v["blancs"].isNotNull() & v["nuls"].isNotNull()
               & v["exprimes"].isNotNull() & v["votants_urne"].isNotNull(),
               F.struct(F.lit("ballots").alias("check"), v["votants_urne"].alias("expected"),
                        (v["blancs"] + v["nuls"] + v["exprimes"]).alias("actual"))),
        F.when(has(["exprimes"]) & v["exprimes"].isNotNull(),
               F.struct(F.lit("candidates").alias("check"), v["exprimes"].alias("expected"), cand_sum.alias("actual"))),
        F.when(has(["abstentions", "votants_emarg", "inscrits"]) & v["abstentions"].isNotNull()
               & v["votants_emarg"].isNotNull() & v["inscrits"].isNotNull(),
               F.struct(F.lit("registered").alias("check"), v["inscrits"].alias("expected"),
                        (v["abstentions"] + v["votants_emarg"]).alias("actual"))))
    out = rows.select("source_file", "line_no", F.explode(checks).alias("c")).where(F.col("c").isNotNull())
    out = out.select("source_file", "line_no", "c.check", "c.expected", "c.actual")
    return out.where(F.col("expected") != F.col("actual"))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values per source and declared column, over every row."""
    p = presidential(spark, tables_dir)
    lay = p.layout
    rows = p.tagged()
    physical = [c for c in lay.member_columns()]
    missing = {}
    for c in physical:
        col = F.col(f"`{c}`")
        miss = col.isNull() | (strip_unicode(col) == "") if c in lay.string_columns else col.isNull()
        missing[c] = F.count(F.when(miss, 1)).alias(f"m_{c}")
    g = rows.groupBy("entry_id", "source_file").agg(F.count(F.lit(1)).alias("rows"), *missing.values())

    def fields(s):
        items = [f"named_struct('column_name', {pres.sql_string(h)}, 'nulls', "
                 f"{pres.sql_ident('m_' + c) if c in s.physical else 'rows'})"
                 for h, c in zip(s.header, s.columns)]
        return f"array({', '.join(items)})" if items else None
    per = F.expr(lay._by_entry(fields))
    out = g.select("source_file", "rows", F.explode(per).alias("f"))
    return out.select("source_file", "f.column_name", "rows", F.col("f.nulls").cast("long").alias("nulls"),
                      (F.col("f.nulls") / F.col("rows")).alias("null_share"))


def turnout_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of station turnout per source."""
    t = station_turnout(spark, tables_dir).where(F.col("turnout").isNotNull())
    g = t.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                     F.percentile_approx("turnout", [0.1, 0.5, 0.9], 10000).alias("q"))
    return g.select("source_file", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations per source and constituency, from a sketch that is exact for small groups."""
    p = presidential(spark, tables_dir)
    lay = p.layout
    rows = p.tagged().select("source_file", lay.field_value("circonscription", "string").alias("circonscription"),
                             lay.station().alias("station"))
    g = rows.groupBy("source_file", "circonscription").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station", 14)).alias("estimate"))
    return g.select("source_file", "circonscription", F.col("estimate").cast("double"))


def commune_presidential_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presidential votes per commune, election, round and candidate."""
    p = presidential(spark, tables_dir)
    cells = p.loaded_cells().withColumn("commune", F.substring_index("station", "_", 1))
    g = cells.groupBy("commune", "annee", "num_tour", "candidat_id").agg(
        F.sum("nb_voix").cast("long").alias("votes"), F.count_distinct("station").alias("stations"))
    return g.select("commune", F.col("annee").cast("int"), F.col("num_tour").cast("int"),
                    F.col("candidat_id").cast("long"), "votes", "stations")


def vote_totals(facts: DataFrame) -> DataFrame:
    """Votes, fact lines and share per (annee, num_tour, candidat_id) of a fact table."""
    g = facts.groupBy("annee", "num_tour", "candidat_id").agg(
        F.first("nom").alias("nom"), F.first("prenom").alias("prenom"),
        F.coalesce(F.sum("nb_voix"), F.lit(0)).cast("long").alias("votes"), F.count(F.lit(1)).alias("lines"))
    total = F.sum("votes").over(Window.partitionBy("annee", "num_tour"))
    return g.select("annee", "num_tour", "candidat_id", "nom", "prenom", "votes", "lines",
                    safe_ratio(F.col("votes"), total).alias("share"))


def presidential_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The presidential fact rows without their ids (for totals)."""
    p = presidential(spark, tables_dir)
    return pres.fact_rows(pres.fact_cells(p.kept(), p.layout, p.labels))


def candidate_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total presidential votes per year, round and candidate, with shares."""
    return vote_totals(presidential_fact_rows(spark, tables_dir))


def presidential_candidate_columns(p: pres.PresidentialInputs) -> DataFrame:
    """(entry_id, position, column_name, label, resolved) of the presidential candidate columns."""
    w = Window.partitionBy("entry_id").orderBy("position")
    return p.labels.select("entry_id", F.row_number().over(w).cast("int").alias("position"), "column_name",
                           "label", F.col("candidat_id").isNotNull().alias("resolved"))


