"""Jobs that span both elections: manifest status, audits, column labels, blocs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.functions.numbers import count_problem, safe_ratio, whole_long
from ballotflow.jobs import municipal_jobs as mj
from ballotflow.jobs import presidential_jobs as pj
from ballotflow.jobs.common import read_table
from ballotflow.operators.cleaning import clean_records, dedup_rows, is_empty_line
from ballotflow.operators.lineage import cut_lineage
from ballotflow.operators.resolve import roster_index
from ballotflow.operators.spelling import closest_labels
from ballotflow.plans import dimensions as dims
from ballotflow.plans import indicators as ind
from ballotflow.plans import municipal as mun
from ballotflow.plans import presidential as pres

log = logging.getLogger(__name__)


# Reference SQL (DuckDB) for the manifest status, with the landing root written out.
READ_MANIFEST_SQL = f"""
SELECT m.entry_id, m.election, m.year, m."round", m.file_name,
       CASE WHEN r.path IS NULL THEN 'missing' ELSE 'found' END AS status
FROM file_manifest m LEFT JOIN raw_files r ON r.path = '{mun.LANDING_ROOT}' || m.file_name
WHERE m.election = 'municipal'
UNION ALL
SELECT m.entry_id, m.election, m.year, m."round", m.file_name,
       CASE WHEN m.file_name IN (SELECT source_file FROM presidential_returns) THEN 'found' ELSE 'missing' END
FROM file_manifest m WHERE m.election = 'presidential'
UNION ALL
SELECT NULL, NULL, NULL, NULL, substr(path, {len(mun.LANDING_ROOT) + 1}), 'undeclared'
FROM raw_files
WHERE starts_with(path, '{mun.LANDING_ROOT}') AND ends_with(path, '.csv')
  AND NOT starts_with(path, '{mun.LANDING_ROOT}divers/')
  AND path NOT IN (SELECT '{mun.LANDING_ROOT}' || file_name FROM file_manifest WHERE election = 'municipal')
"""


def manifest_status(manifest: DataFrame, raw: DataFrame, returns: DataFrame,
                    root: str = mun.LANDING_ROOT) -> DataFrame:
    """Status of every manifest entry ('found' or 'missing'), plus undeclared municipal CSVs."""
    paths = raw.select("path")
    m = mun.municipal_entries(manifest, root).join(paths.withColumn("_found", F.lit(True)), "path", "left")
    m = m.select("entry_id", "election", "year", "round", "file_name",
                 F.when(F.col("_found"), "found").otherwise("missing").alias("status"))
    sources = returns.select(F.col("source_file").alias("file_name")).distinct().withColumn("_found", F.lit(True))
    p = manifest.where(F.col("election") == "presidential").join(sources, "file_name", "left").select(
        "entry_id", "election", "year", "round", "file_name",
        F.when(F.col("_found"), "found").otherwise("missing").alias("status"))
    declared = mun.municipal_entries(manifest, root).select("path")
    undeclared = (paths.where(F.col("path").startswith(root) & F.col("path").endswith(".csv")
                              & ~F.col("path").startswith(root + "divers/"))
                  .join(declared, "path", "left_anti")
                  .select(F.lit(None).cast("long").alias("entry_id"), F.lit(None).cast("string").alias("election"),
                          F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("round"),
                          F.substring("path", len(root) + 1, 1 << 30).alias("file_name"),
                          F.lit("undeclared").alias("status")))
    return m.unionByName(p).unionByName(undeclared).select(
        F.col("entry_id").cast("long"), "election", F.col("year").cast("int"), F.col("round").cast("int"),
        "file_name", "status")


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared sources matched to delivered data; warns about missing municipal files."""
    status = manifest_status(read_table(spark, tables_dir, "file_manifest"), read_table(spark, tables_dir, "raw_files"),
                             read_table(spark, tables_dir, "presidential_returns"))
    missing = status.where((F.col("election") == "municipal") & (F.col("status") == "missing")).count()
    if missing:
        log.warning("%d declared municipal files were not delivered", missing)
    return status


def candidate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared source, the candidate or slate count columns and their match labels."""
    p = pj.presidential(spark, tables_dir)
    m = mj.municipal(spark, tables_dir)
    keys = mj.alias_keys(spark, tables_dir)
    return pj.presidential_candidate_columns(p).unionByName(mj.municipal_candidate_columns(m, keys)).select(
        F.col("entry_id").cast("long"), "position", "column_name", "label", "resolved")


def unresolved_labels(spark: SparkSession, tables_dir: str, p: pres.PresidentialInputs | None = None,
                      m: mun.MunicipalInputs | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Selected count-column labels resolving to no candidate, with sources and votes."""
    p = p or pj.presidential(spark, tables_dir)
    pcells = pres.unpivot_cells(p.kept(), p.layout, p.labels, station=False).where(F.col("candidat_id").isNull())
    pres_votes = pcells.groupBy("label").agg(F.countDistinct("entry_id").alias("sources"),
                                             F.sum("nb_voix").alias("votes"))
    pres_cols = p.labels.where(F.col("candidat_id").isNull()).groupBy("label").agg(
        F.countDistinct("entry_id").alias("sources"))
    pres_out = pres_cols.join(pres_votes.drop("sources"), "label", "left").withColumn("election", F.lit("presidential"))
    m = m or mj.municipal(spark, tables_dir)
    keys = (keys or mj.alias_keys(spark, tables_dir)).where(F.col("candidat_id").isNotNull()).select(
        F.col("key").alias("label"), F.lit(True).alias("_r"))
    slates = m.slates().join(keys, "label", "left").where(F.col("_r").isNull())
    cells = m.kept().join(slates, "path").select(
        "label", mun.count_value(F.col("values")[F.col("position") - 1]).alias("v"))
    mun_votes = cells.groupBy("label").agg(F.sum("v").alias("votes"))
    mun_cols = slates.groupBy("label").agg(F.countDistinct("entry_id").alias("sources"))
    mun_out = mun_cols.join(mun_votes, "label", "left").withColumn("election", F.lit("municipal"))
    return pres_out.unionByName(mun_out).select("election", "label", F.col("sources").cast("long"),
                                                F.col("votes").cast("double"))


def suggest_alias_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each label that the roster doesn't spell, the closest one of its area that it does, if any is close.

    Presidential sources are one area, and so are the municipal ones of each commune.
    ``overridden`` tells whether an override exists for the label already.
    """
    entries = read_table(spark, tables_dir, "file_manifest").select("entry_id", F.when(
        F.col("election") == "presidential", "presidential").otherwise(F.substring_index("file_name", "/", 1)).alias("area"))
    keys = roster_index(dims.roster_with_ids(read_table(spark, tables_dir, "candidate_roster")))
    labels = candidate_columns(spark, tables_dir).join(entries, "entry_id").select("area", "label").distinct()
    labels = cut_lineage(labels.join(keys.withColumnRenamed("key", "label"), "label", "left"))
    closest = closest_labels(labels.where(F.col("candidat_id").isNull()), labels.where(F.col("candidat_id").isNotNull()))
    ids = keys.withColumnRenamed("key", "suggestion")
    aliases = read_table(spark, tables_dir, "alias_overrides").select(F.col("alias").alias("label")).distinct()
    out = closest.join(ids, "suggestion").join(aliases.withColumn("_listed", F.lit(True)), "label", "left")
    return out.select("area", "label", "suggestion", F.col("candidat_id").cast("long"), "distance",
                      F.coalesce("_listed", F.lit(False)).alias("overridden"))


def whole_sum(numbers: Column) -> Column:
    """Sum of an array's whole numbers; nulls and fractions count as 0."""
    zero = F.lit(0).cast("long")
    return F.aggregate(numbers, zero, lambda total, n: total + F.coalesce(whole_long(n), zero))


def audit_sums(lines: DataFrame, kept: Column, read: Column, loaded: Column) -> DataFrame:
    """Audit columns per entry from distinct lines with ``copies``, and arrays of the counts read and loaded on each."""
    def of_kept(value: Column) -> Column:
        return F.sum(F.when(kept, value))

    return lines.groupBy("entry_id").agg(
        F.sum("copies").alias("rows_read"), (F.sum("copies") - F.count(F.when(kept, 1))).alias("rows_removed"),
        of_kept(F.size(loaded)).alias("facts_loaded"), of_kept(whole_sum(loaded)).alias("votes_loaded"),
        of_kept(whole_sum(read)).alias("votes_read"))


def presidential_audit(p: pres.PresidentialInputs) -> DataFrame:
    """Audit columns of the presidential sources, from one scan of the returns."""
    # One row per source, with the places of its resolved columns.
    resolved = p.labels.where(F.col("candidat_id").isNotNull()).groupBy("entry_id").agg(F.collect_set("position").alias("resolved"))
    lines = p.kept().join(F.broadcast(resolved), "entry_id", "left").select(
        "entry_id", "copies", "resolved", p.layout.candidate_cells().alias("cells"))
    loaded = F.filter("cells", lambda c: F.coalesce(F.array_contains("resolved", c["position"]), F.lit(False))
                      & count_problem(c["nb_voix"]).isNull())
    return audit_sums(lines, F.lit(True), F.col("cells.nb_voix"), loaded["nb_voix"])


def municipal_audit(m: mun.MunicipalInputs, resolved_keys: DataFrame) -> DataFrame:
    """Audit columns of the readable municipal files, from one parse of their lines."""
    slates = m.slates().join(resolved_keys.select(F.col("key").alias("label")), "label").groupBy("entry_id").agg(
        F.collect_list("position").alias("resolved"))
    files = m.entry_files().select("entry_id", "path").join(slates, "entry_id", "left")
    lines = dedup_rows(clean_records(m.records)).join(files, "path").select(
        "entry_id", "copies", is_empty_line().alias("empty"), F.coalesce("resolved", F.array().cast("array<int>")).alias("resolved"),
        F.transform("values", lambda v: F.struct(mun.count_value(v).alias("n"), mun.count_problem_text(v).alias("problem"))).alias("cells"))
    loaded = F.filter(F.transform("resolved", lambda at: F.get("cells", at - 1)), lambda c: c["problem"].isNull())
    read = F.slice("cells", mun.LEADING_COLUMNS + 1, 1 << 30)
    sums = audit_sums(lines, ~F.col("empty"), read["n"], loaded["n"])
    return files.select("entry_id").join(sums, "entry_id", "left")


def audit_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per found and readable source: lines read and removed, facts and votes loaded or left out."""
    both = presidential_audit(pj.presidential(spark, tables_dir)).unionByName(
        municipal_audit(mj.municipal(spark, tables_dir), mj.resolved_keys(spark, tables_dir)))
    manifest = read_table(spark, tables_dir, "file_manifest").select(
        "entry_id", "election", F.col("year").cast("int"), F.col("round").cast("int"))
    counts = ["rows_read", "rows_removed", "facts_loaded", "votes_loaded", "votes_read"]
    filled = both.join(manifest, "entry_id").select(F.col("entry_id").cast("long"), "election", "year", "round",
                                                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return filled.withColumn("votes_left_out", F.col("votes_read") - F.col("votes_loaded"))


def orphan_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates that receive no fact row in either result table."""
    cands = _candidates(spark, tables_dir)
    used = (pj.presidential_fact_rows(spark, tables_dir).select("candidat_id")
            .unionByName(mj.municipal_fact_rows(spark, tables_dir).select("candidat_id")).distinct())
    return cands.join(used, cands["id"] == used["candidat_id"], "left_anti").select(
        "id", "nom", "prenom", "parti_politique_id")


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    parties = dims.party_dimension(read_table(spark, tables_dir, "party_taxonomy"))
    return dims.candidate_dimension(read_table(spark, tables_dir, "candidate_roster"), parties)


def candidate_blocs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(candidat_id, bloc): the bord of each candidate's party, null without a party."""
    parties = dims.party_dimension(read_table(spark, tables_dir, "party_taxonomy"))
    cands = dims.candidate_dimension(read_table(spark, tables_dir, "candidate_roster"), parties)
    return cands.join(parties.select(F.col("id").alias("parti_politique_id"), F.col("bord").alias("bloc")),
                      "parti_politique_id", "left").select(F.col("id").alias("candidat_id"), "bloc")


def bloc_shares(votes: DataFrame, blocs: DataFrame) -> DataFrame:
    """Votes and share per (election, annee, num_tour, bloc) of (election, annee, num_tour, candidat_id, nb_voix)."""
    g = votes.join(blocs, "candidat_id", "left").groupBy("election", "annee", "num_tour", "bloc").agg(
        F.sum("nb_voix").cast("long").alias("votes"))
    total = F.sum("votes").over(Window.partitionBy("election", "annee", "num_tour"))
    return g.select("election", F.col("annee").cast("int"), F.col("num_tour").cast("int"), "bloc", "votes",
                    safe_ratio(F.col("votes"), total).alias("share"))


def bloc_vote_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and share per political bloc for every election and round."""
    pv = pj.presidential_fact_rows(spark, tables_dir).select(
        F.lit("presidential").alias("election"), "annee", "num_tour", "candidat_id", "nb_voix")
    mv = mj.municipal_fact_rows(spark, tables_dir).select(
        F.lit("municipal").alias("election"), "annee", "num_tour", "candidat_id", "nb_voix")
    return bloc_shares(pv.unionByName(mv), candidate_blocs(spark, tables_dir))


def vote_vs_indicators(spark: SparkSession, tables_dir: str, commune: str = "C000000",
                       zone: str = "Valdorne") -> DataFrame:
    """One area's bloc shares per election beside that year's average indicators."""
    p = pj.presidential(spark, tables_dir)
    pcells = p.loaded_cells().where(F.substring_index("station", "_", 1) == F.lit(commune)).select(
        F.lit("presidential").alias("election"), "annee", "num_tour", "candidat_id", "nb_voix")
    m = mj.municipal(spark, tables_dir)
    mcells = mun.slate_facts(m, mj.resolved_keys(spark, tables_dir)).where(
        F.col("problem").isNull() & F.col("path").startswith(mun.LANDING_ROOT + commune + "/")).select(
        F.lit("municipal").alias("election"), F.col("year").alias("annee"), F.col("round").alias("num_tour"),
        "candidat_id", "nb_voix")
    shares = bloc_shares(pcells.unionByName(mcells), candidate_blocs(spark, tables_dir))
    series = {measure: read_table(spark, tables_dir, table) for table, measure in ind.SERIES}
    annual = ind.indicator_annual(ind.indicator_panel(read_table(spark, tables_dir, "unemployment_wide"), series)) \
        .where(F.col("zone") == F.lit(zone)).drop("zone", "quarters")
    return shares.join(annual, "annee", "left").select(
        "election", "annee", "num_tour", "bloc", "votes", "share", "taux_chomage", "taux_criminalite",
        "taux_pauvrete", "revenu_median")
