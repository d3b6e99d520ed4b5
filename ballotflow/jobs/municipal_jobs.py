"""Jobs over the municipal result files: facts, left-out slates and commune analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.functions.numbers import safe_ratio
from ballotflow.functions.text import strip_unicode
from ballotflow.jobs.common import read_table, scratch_dir
from ballotflow.jobs.presidential_jobs import light_candidates
from ballotflow.operators.keys import next_id
from ballotflow.plans import dimensions as dims
from ballotflow.plans import municipal as mun


def municipal(spark: SparkSession, tables_dir: str) -> mun.MunicipalInputs:
    """Declared municipal files, parsed and cleaned."""
    return mun.municipal_inputs(read_table(spark, tables_dir, "raw_files"),
                                read_table(spark, tables_dir, "file_manifest"))


def resolved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys with a candidate id, with the candidate's nom and prenom."""
    roster = read_table(spark, tables_dir, "candidate_roster")
    index = dims.candidate_alias_index(roster, read_table(spark, tables_dir, "alias_overrides"))
    return dims.resolved_labels(index, light_candidates(roster))


def alias_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match key with its id (possibly null)."""
    return dims.candidate_alias_index(read_table(spark, tables_dir, "candidate_roster"),
                                      read_table(spark, tables_dir, "alias_overrides"))


def municipal_results(spark: SparkSession, tables_dir: str, m: mun.MunicipalInputs | None = None, resolved: DataFrame | None = None) -> DataFrame:
    """One fact row per kept line and allow-listed, resolved slate, numbered across entries."""
    m = m or municipal(spark, tables_dir)
    return mun.number_municipal(mun.slate_facts(m, resolved or resolved_keys(spark, tables_dir)))


def municipal_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipal fact rows without their ids (for totals)."""
    m = municipal(spark, tables_dir)
    return mun.municipal_fact_rows(mun.slate_facts(m, resolved_keys(spark, tables_dir)))


def rejected_municipal_counts(spark: SparkSession, tables_dir: str, m: mun.MunicipalInputs | None = None,
                              resolved: DataFrame | None = None) -> DataFrame:
    """Resolved slate cells whose count is fractional or not a number."""
    m = m or municipal(spark, tables_dir)
    cells = mun.slate_facts(m, resolved or resolved_keys(spark, tables_dir))
    return cells.where(F.col("problem").isNotNull()).select("entry_id", "line", "name", "candidat_id", "problem")


def municipal_station_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept line x count column, with station code, label, id and whole-number count."""
    m = municipal(spark, tables_dir)
    cells = mun.line_cells(m).join(alias_keys(spark, tables_dir).withColumnRenamed("key", "label"), "label", "left")
    return cells.select("entry_id", "line", F.substring_index("station_label", " - ", 1).alias("code"),
                        "column_name", "label", F.col("candidat_id").cast("long"),
                        F.col("whole").alias("nb_voix"), F.col("year").cast("int").alias("annee"),
                        F.col("round").cast("int").alias("num_tour"))


def left_out_slates(spark: SparkSession, tables_dir: str, m: mun.MunicipalInputs | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Count columns that give no fact, unlisted or unresolved, with the votes they carry."""
    m = m or municipal(spark, tables_dir)
    cells = mun.line_cells(m)
    keys = (keys or alias_keys(spark, tables_dir)).where(F.col("candidat_id").isNotNull()).select(
        F.col("key").alias("label"), F.lit(True).alias("_resolved"))
    cols = m.count_columns().join(keys, "label", "left")
    listed = F.array_contains(F.coalesce("allow_list", F.array().cast("array<string>")), F.col("column_name"))
    cols = cols.select("entry_id", "path", "position", "column_name",
                       F.when(~listed, F.lit("not listed")).when(F.col("_resolved").isNull(), F.lit("unresolved"))
                       .alias("reason")).where(F.col("reason").isNotNull())
    votes = cells.groupBy("entry_id", "position").agg(F.sum("whole").alias("votes"))
    out = cols.join(votes, ["entry_id", "position"], "left")
    return out.groupBy("entry_id", "column_name").agg(
        F.first("reason").alias("reason"), F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"))


def allow_list_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-listed slate names missing from the declared file's header."""
    m = municipal(spark, tables_dir)
    ef = m.entry_files().select("entry_id", "snake_names", F.explode(F.array_distinct("allow_list")).alias("name"))
    return ef.where(~F.array_contains("snake_names", F.col("name"))).select("entry_id", "name")


def municipal_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters, voters and turnout per commune, election and round."""
    m = municipal(spark, tables_dir)
    ef = m.entry_files().select("entry_id", "path", "year", "round",
                                F.array_position("names", F.lit("inscrits")).cast("int").alias("_i"),
                                F.array_position("names", F.lit("votants")).cast("int").alias("_v"))
    cells = m.kept().join(ef, "path")

    def whole_at(pos):
        return F.when(F.col(pos) > 0, mun.whole_long(mun.count_value(F.col("values")[F.col(pos) - 1])))

    rows = cells.select(mun.commune_of(F.col("path")).alias("commune"), "year", "round",
                        whole_at("_i").alias("i"), whole_at("_v").alias("v"))
    both = F.col("i").isNotNull() & F.col("v").isNotNull()
    g = rows.groupBy("commune", "year", "round").agg(
        F.sum("i").alias("registered"), F.sum("v").alias("voters"),
        F.sum(F.when(both, F.col("v"))).alias("_v2"), F.sum(F.when(both, F.col("i"))).alias("_i2"))
    return g.select("commune", F.col("year").cast("int").alias("annee"), F.col("round").cast("int").alias("num_tour"),
                    F.col("registered").cast("long"), F.col("voters").cast("long"),
                    safe_ratio(F.col("_v2").cast("double"), F.col("_i2").cast("double")).alias("turnout"))


def municipal_commune_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per commune, election and slate from the raw files, all slates included."""
    m = municipal(spark, tables_dir)
    cells = mun.line_cells(m).where(~((F.col("name") == "total") | F.col("name").startswith("total_")))
    rows = cells.select(mun.commune_of(F.col("path")).alias("commune"), "year", "round",
                        F.upper(strip_unicode("raw_name")).alias("slate"), "whole")
    g = rows.groupBy("commune", "year", "round", "slate").agg(
        F.sum("whole").cast("long").alias("votes"), F.count(F.lit(1)).alias("lines"))
    return g.select("commune", F.col("year").cast("int").alias("annee"), F.col("round").cast("int").alias("num_tour"),
                    "slate", "votes", "lines")


def first_round_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading slate of each commune's first round and whether it won an outright majority."""
    totals = municipal_commune_totals(spark, tables_dir).where(F.col("num_tour") == 1)
    lead = totals.groupBy("commune", "annee").agg(
        F.min(F.struct((-F.coalesce("votes", F.lit(0))).alias("neg"), "slate")).alias("top"))
    m = municipal(spark, tables_dir)
    valid = mun.named_column_values(m, "exprimés").where(F.col("round") == 1).groupBy(
        mun.commune_of(F.col("path")).alias("commune"), F.col("year").cast("int").alias("annee")).agg(
        F.sum("exprimés").cast("long").alias("valid"))
    out = lead.join(valid, ["commune", "annee"], "left")
    leader_votes = (-F.col("top.neg")).cast("long")
    return out.select("commune", "annee", F.col("top.slate").alias("leader"), leader_votes.alias("leader_votes"),
                      F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
                      (leader_votes * 2 > F.coalesce("valid", F.lit(0))).alias("majority"))


def station_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose name changes between the two rounds of one commune's election."""
    m = municipal(spark, tables_dir)
    ef = m.entry_files().select("entry_id", "path", "file_name", "year", "round")
    lines = m.kept().join(ef, "path").select("file_name", "year", "round", "line",
                                             F.col("values")[0].alias("label"))
    lines = lines.where(F.col("label").contains(" - ")).select(
        "file_name", "year", "round", "line", F.substring_index("label", " - ", 1).alias("code"),
        F.expr("substring(label, instr(label, ' - ') + 3)").alias("name"))
    first = lines.groupBy("file_name", "year", "round", "code").agg(F.min_by("name", "line").alias("name"))
    r1 = first.where(F.col("round") == 1).select("file_name", "year", "code", F.col("name").alias("name_1"))
    r2 = first.where(F.col("round") == 2).select(
        F.replace("file_name", F.lit("-2-tour-"), F.lit("-1-tour-")).alias("file_name"), "year", "code",
        F.col("name").alias("name_2"))
    out = r1.join(r2, ["file_name", "year", "code"])
    return out.where(F.col("name_1") != F.col("name_2")).select(
        "file_name", F.col("year").cast("int"), "code", "name_1", "name_2")


def published_files(spark: SparkSession, tables_dir: str, late_days: int = 60) -> DataFrame:
    """Declared municipal files that were delivered, with ``late``: long after the first one of their election and round."""
    raw = read_table(spark, tables_dir, "raw_files").select("path", "modificationTime")
    found = mun.municipal_entries(read_table(spark, tables_dir, "file_manifest")).join(raw, "path")
    firsts = found.groupBy("year", "round").agg(F.min("modificationTime").alias("first_published"))
    late = F.col("modificationTime") > F.col("first_published") + F.expr(f"INTERVAL {late_days} DAYS")
    return found.join(firsts, ["year", "round"]).withColumn("late", late)


def late_publications(spark: SparkSession, tables_dir: str, late_days: int = 60) -> DataFrame:
    """Per municipal election and round: files published, late ones, first and last times."""
    g = published_files(spark, tables_dir, late_days).groupBy("year", "round").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("late"), 1)).alias("late_files"),
        F.min("modificationTime").alias("first_published"), F.max("modificationTime").alias("last_published"))
    return g.select(F.col("year").cast("int"), F.col("round").cast("int"), "files", "late_files",
                    "first_published", "last_published")


def append_year(table_path: str, spark: SparkSession, m: mun.MunicipalInputs, resolved: DataFrame, year: int) -> None:
    """Append one year's municipal facts to the table at ``table_path``.

    Ids continue after the table's greatest id; existing files are left as
    they are (append mode). A year already present adds nothing.
    """
    existing = spark.read.parquet(table_path)
    if existing.where(F.col("annee") == year).limit(1).count() > 0:
        return
    cells = mun.slate_facts(m, resolved).where(F.col("year") == year)
    mun.number_municipal(cells, start=next_id(existing)).write.mode("append").parquet(table_path)


def append_municipal_year(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Build the facts of all other years, then append ``year``'s facts with continuing ids."""
    m = municipal(spark, tables_dir)
    resolved = resolved_keys(spark, tables_dir)
    path = scratch_dir(spark, "municipal-results")
    base = mun.number_municipal(mun.slate_facts(m, resolved).where(F.col("year") != year))
    base.write.parquet(path)
    append_year(path, spark, m, resolved, year)
    append_year(path, spark, m, resolved, year)
    return spark.read.parquet(path)


def municipal_candidate_columns(m: mun.MunicipalInputs, keys: DataFrame) -> DataFrame:
    """(entry_id, position, column_name, label, resolved) for allow-listed columns present."""
    resolved = keys.where(F.col("candidat_id").isNotNull()).select(F.col("key").alias("label"),
                                                                    F.lit(True).alias("_r"))
    s = m.slates().join(resolved, "label", "left")
    w = Window.partitionBy("entry_id").orderBy("allow_pos")
    return s.select("entry_id", F.row_number().over(w).cast("int").alias("position"),
                    F.col("name").alias("column_name"), "label",
                    F.coalesce("_r", F.lit(False)).alias("resolved"))
