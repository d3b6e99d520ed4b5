"""Jobs building the party and candidate dimensions and the candidate key index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.jobs.common import read_table
from ballotflow.operators import resolve
from ballotflow.plans import dimensions as dims


def party_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties: distinct cleaned (name, bloc) pairs numbered by first appearance."""
    return dims.party_dimension(read_table(spark, tables_dir, "party_taxonomy"))


def candidate_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates: one row per roster entry with its party id."""
    parties = dims.party_dimension(read_table(spark, tables_dir, "party_taxonomy"))
    return dims.candidate_dimension(read_table(spark, tables_dir, "candidate_roster"), parties)


def candidate_alias_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match key -> candidate id, with spelling overrides applied in order."""
    return dims.candidate_alias_index(read_table(spark, tables_dir, "candidate_roster"),
                                      read_table(spark, tables_dir, "alias_overrides"))


def alias_chain_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match key -> candidate id following chains of overrides, order-independent."""
    roster = dims.roster_with_ids(read_table(spark, tables_dir, "candidate_roster"))
    return resolve.alias_chain_closure(roster, read_table(spark, tables_dir, "alias_overrides"))


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys claimed by several roster entries or overrides, and the final winner."""
    roster = dims.roster_with_ids(read_table(spark, tables_dir, "candidate_roster"))
    return resolve.alias_conflicts(roster, read_table(spark, tables_dir, "alias_overrides"))


def party_bloc_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party names the taxonomy lists under more than one bloc."""
    return dims.party_bloc_conflicts(read_table(spark, tables_dir, "party_taxonomy"))


def dangling_references(roster: DataFrame, overrides: DataFrame, parties: DataFrame) -> DataFrame:
    """Roster parties naming no party, and overrides whose canonical is not yet a key.

    Columns: child, ordinal, value. Null references are not violations.
    """
    bad_party = (roster.where(F.col("party").isNotNull())
                 .join(parties.select(F.col("nom_parti").alias("party")), "party", "left_anti")
                 .select(F.lit("candidate_roster.party").alias("child"), "ordinal", F.col("party").alias("value")))
    keys = resolve.roster_index(dims.roster_with_ids(roster)).select("key")
    reads = overrides.select(F.col("canonical").alias("key"), "ordinal", F.lit(0).alias("kind"))
    sets = overrides.select(F.col("alias").alias("key"), "ordinal", F.lit(1).alias("kind"))
    before = Window.partitionBy("key").orderBy("ordinal", "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = reads.unionByName(sets).withColumn(
        "_set_before", F.max(F.col("kind")).over(before))
    unset = events.where((F.col("kind") == 0) & F.coalesce(F.col("_set_before"), F.lit(0)).eqNullSafe(0))
    bad_canonical = unset.join(keys, "key", "left_anti").select(
        F.lit("alias_overrides.canonical").alias("child"), "ordinal", F.col("key").alias("value"))
    return bad_party.unionByName(bad_canonical)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References in the roster and overrides that point at nothing."""
    parties = dims.party_dimension(read_table(spark, tables_dir, "party_taxonomy"))
    return dangling_references(read_table(spark, tables_dir, "candidate_roster"),
                               read_table(spark, tables_dir, "alias_overrides"), parties)
