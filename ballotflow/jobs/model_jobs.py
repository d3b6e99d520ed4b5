"""Vote transfers between the rounds of an election, estimated from station results.

Stations are reduced to sums of products by distributed aggregations, so only
tables whose size is bounded by the number of candidates reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.jobs import presidential_jobs as pj


def transfer_matrix(xtx: dict, xty: dict, from_ids: list[int], to_ids: list[int]) -> np.ndarray:
    """Least-squares transfer shares, clipped at 0 and scaled so each row sums to 1."""
    a = np.array([[xtx.get((i, k), 0.0) for k in from_ids] for i in from_ids])
    b = np.array([[xty.get((i, j), 0.0) for j in to_ids] for i in from_ids])
    t, *_ = np.linalg.lstsq(a, b, rcond=None)
    t = np.clip(t, 0.0, None)
    sums = t.sum(axis=1, keepdims=True)
    return np.divide(t, sums, out=np.zeros_like(t), where=sums > 0)


def estimate_transfers(r1: DataFrame, r2: DataFrame) -> list[tuple]:
    """Transfer shares per year from round-1 (annee, station, i, x) and round-2 (annee, station, j, y) shares.

    Only stations present in both rounds count.
    """
    first = r1.groupBy("annee", "station").agg(F.collect_list(F.struct(F.col("i").alias("candidat_id"), F.col("x").alias("share"))).alias("first"))
    second = r2.groupBy("annee", "station").agg(F.collect_list(F.struct(F.col("j").alias("candidat_id"), F.col("y").alias("share"))).alias("second"))
    return station_transfers(first.join(second, ["annee", "station"]))


def station_transfers(stations: DataFrame) -> list[tuple]:
    """Transfer shares per year from (annee, first, second): each station's (candidat_id, share) in both rounds.

    The normal equations are sums over stations computed by Spark (one row per candidate pair
    per year reaches the driver); the small solve runs on the driver.
    """
    def products(kind: str, others: str):
        return F.flatten(F.transform("first", lambda a: F.transform(others, lambda b: F.struct(
            F.lit(kind).alias("kind"), a["candidat_id"].alias("a"), b["candidat_id"].alias("b"), (a["share"] * b["share"]).alias("v")))))

    zero = F.lit(0).cast("long")
    n = F.array(F.struct(F.lit("n").alias("kind"), zero.alias("a"), zero.alias("b"), F.lit(1.0).alias("v")))
    terms = stations.select("annee", F.inline(F.concat(products("xx", "first"), products("xy", "second"), n)))
    # One aggregation, one small result: every sum the solve needs, per year.
    stats = terms.groupBy("annee", "kind", "a", "b").agg(F.sum("v").alias("v")).collect()
    counts = {r.annee: int(r.v) for r in stats if r.kind == "n"}
    rows = []
    for year in sorted(counts):
        a = {(r.a, r.b): r.v for r in stats if r.annee == year and r.kind == "xx"}
        b = {(r.a, r.b): r.v for r in stats if r.annee == year and r.kind == "xy"}
        from_ids = sorted({i for i, _ in a})
        to_ids = sorted({j for _, j in b})
        if not from_ids or not to_ids:
            continue
        t = transfer_matrix(a, b, from_ids, to_ids)
        rows += [(int(year), int(i), int(j), float(t[x, y]), int(counts[year]))
                 for x, i in enumerate(from_ids) for y, j in enumerate(to_ids)]
    return rows


def vote_transfer_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per presidential year, the estimated share of each round-1 candidate's voters
    that went to each round-2 candidate.

    Model: on every station present in both rounds, the round-2 share of
    candidate j is sum_i (round-1 share of i) * T[i, j]. T is solved by least
    squares from the normal equations; its inputs are sums over stations.
    """
    rows = station_transfers(pj.station_rounds(pj.presidential(spark, tables_dir)))
    return spark.createDataFrame(rows, "annee int, from_candidat_id bigint, to_candidat_id bigint, "
                                       "transfer_share double, stations bigint")
