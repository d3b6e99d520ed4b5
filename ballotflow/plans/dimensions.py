"""Party and candidate dimensions, and the candidate match-key index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.functions.text import MISSING_TOKENS, UNICODE_WHITESPACE
from ballotflow.operators.columns import clean_string_columns, distinct_first_seen
from ballotflow.operators.keys import assign_ids, span_bucket
from ballotflow.operators import resolve


def _clean_sql(col: str) -> str:
    """DuckDB text cleaning: U+FFFD removed, Unicode white space stripped, missing tokens null."""
    s = f"trim(replace({col}, '\ufffd', ''), '{UNICODE_WHITESPACE}')"
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {s} IN ({tokens}) THEN NULL ELSE {s} END"


# Reference SQL (DuckDB) for the party dimension: distinct cleaned pairs numbered by first line.
PARTY_DIMENSION_SQL = f"""
WITH t AS (SELECT line_no, {_clean_sql('signification')} AS nom_parti, {_clean_sql('bloc')} AS bord
           FROM party_taxonomy),
p AS (SELECT nom_parti, bord, min(line_no) AS first_line FROM t
      WHERE nom_parti IS NOT NULL AND bord IS NOT NULL GROUP BY nom_parti, bord)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS id, nom_parti, bord FROM p
"""

# Reference SQL (DuckDB) for party names listed under two or more blocs.
PARTY_BLOC_CONFLICTS_SQL = f"""
WITH t AS (SELECT line_no, {_clean_sql('signification')} AS signification, {_clean_sql('bloc')} AS bloc
           FROM party_taxonomy WHERE {_clean_sql('signification')} IS NOT NULL)
SELECT signification, list_sort(list_distinct(list(bloc) FILTER (WHERE bloc IS NOT NULL))) AS blocs,
       min(line_no) AS first_line
FROM t GROUP BY signification HAVING count(DISTINCT bloc) >= 2
"""

# Reference SQL (DuckDB) for the candidate dimension: roster order, greatest party id by exact name.
CANDIDATE_DIMENSION_SQL = f"""
WITH parties AS ({PARTY_DIMENSION_SQL}),
by_name AS (SELECT nom_parti, max(id) AS pid FROM parties GROUP BY nom_parti)
SELECT CAST(row_number() OVER (ORDER BY ordinal) AS BIGINT) AS id, last_name AS nom, first_name AS prenom,
       b.pid AS parti_politique_id, CAST(NULL AS DOUBLE) AS popularite
FROM candidate_roster r LEFT JOIN by_name b ON b.nom_parti = r.party
"""


def clean_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy with every text column cleaned (U+FFFD, white space, missing tokens)."""
    return clean_string_columns(taxonomy)


def party_dimension(taxonomy: DataFrame) -> DataFrame:
    """One row per distinct cleaned (signification, bloc) pair, numbered by first line.

    Columns: id, nom_parti, bord. Repeated lines add nothing; a party under
    two blocs gives two rows.
    """
    t = clean_taxonomy(taxonomy).where(F.col("signification").isNotNull() & F.col("bloc").isNotNull())
    pairs = distinct_first_seen(t.withColumnsRenamed({"signification": "nom_parti", "bloc": "bord"}),
                                ["nom_parti", "bord"], "line_no", "_first")
    ids = assign_ids(pairs, ["_first"], [span_bucket("_first")])
    return ids.select("id", "nom_parti", "bord")


def party_bloc_conflicts(taxonomy: DataFrame) -> DataFrame:
    """Party names listed under two or more distinct blocs after cleaning."""
    t = clean_taxonomy(taxonomy).where(F.col("signification").isNotNull())
    g = t.groupBy("signification").agg(
        F.sort_array(F.collect_set("bloc")).alias("blocs"), F.min("line_no").alias("first_line"))
    return g.where(F.size("blocs") >= 2)


def roster_with_ids(roster: DataFrame) -> DataFrame:
    """Roster entries numbered 1..n in ordinal order."""
    return assign_ids(roster, ["ordinal"], [span_bucket("ordinal")])


def candidate_dimension(roster: DataFrame, parties: DataFrame) -> DataFrame:
    """One row per roster entry: id, nom, prenom, parti_politique_id, popularite.

    The party id is the greatest id among parties whose name equals the
    entry's party exactly; null when the party is null or unknown.
    """
    by_name = parties.groupBy(F.col("nom_parti").alias("party")).agg(F.max("id").alias("parti_politique_id"))
    cands = roster_with_ids(roster).join(by_name, "party", "left")
    return cands.select("id", F.col("last_name").alias("nom"), F.col("first_name").alias("prenom"),
                        F.col("parti_politique_id").cast("long"),
                        F.lit(None).cast("double").alias("popularite"))


def candidate_alias_index(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """(key, candidat_id): every match key of a label, after spelling overrides."""
    return resolve.alias_index(roster_with_ids(roster), overrides).select(
        "key", F.col("candidat_id").cast("long"))


def resolved_labels(index: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keys with a non-null id, carrying the candidate's nom and prenom."""
    return index.where(F.col("candidat_id").isNotNull()).join(
        candidates.select(F.col("id").alias("candidat_id"), "nom", "prenom"), "candidat_id", "left")
