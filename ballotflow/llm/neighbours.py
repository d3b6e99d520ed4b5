"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task. A tile first compares 8-bit versions of the vectors. Their rounding errors
bound every true cosine from both sides, so only pairs that can still reach a
query's best ``k`` are computed again in double precision.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 2048


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127: numbers, step, rounding error and length of the rounded vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None]).astype(np.int8)
    rounded = whole * step[:, None]
    return whole, step, np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def first_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` smallest ids of each distinct vector; further copies can't be among the nearest."""
    order = np.argsort(ids, kind="stable")
    _, same = np.unique(vectors[order], axis=0, return_inverse=True)
    by_vector = np.argsort(same.ravel(), kind="stable")
    groups = same.ravel()[by_vector]
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    return order[by_vector[place < keep]]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest candidates of each query as (negative cosine, id), nearest first."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    if not len(ids):
        return best
    keep = first_copies(ids, vectors, k + 1)
    ids, vectors = ids[keep], vectors[keep]
    wide = np.float32 if 127 * 127 * vectors.shape[1] < 1 << 24 else np.float64  # sums stay exact whole numbers
    q, q_step, q_error, _ = quantise(queries)
    c, c_step, c_error, c_length = quantise(vectors)
    for a in range(0, len(query_ids), TILE // 4):
        rows = slice(a, a + TILE // 4)
        for b in range(0, len(ids), TILE):
            cols = slice(b, b + TILE)
            near = (q[rows].astype(wide) @ c[cols].astype(wide).T) * np.outer(q_step[rows], c_step[cols])
            slack = np.outer(q_error[rows], c_length[cols]) + c_error[None, cols] + 1e-6
            near[query_ids[rows, None] == ids[None, cols]] = -np.inf
            low = near - slack
            at = max(low.shape[1] - k, 0)
            floor = np.partition(low, at, axis=1)[:, at] if low.shape[1] >= k else np.full(len(low), -np.inf)
            floor = np.maximum(floor, [-found[-1][0] - 1e-6 if len(found) == k else -np.inf for found in best[rows]])
            i, j = np.nonzero((near + slack >= floor[:, None]) & (near > -np.inf))
            if not len(i):
                continue
            exact = cosines(queries[rows][i], vectors[cols][j])
            cuts = np.searchsorted(i, np.arange(len(low) + 1))
            for r in np.unique(i).tolist():
                part = slice(cuts[r], cuts[r + 1])
                found = zip((-exact[part]).tolist(), ids[cols][j[part]].tolist(), strict=True)
                best[a + r] = heapq.nsmallest(k, [*best[a + r], *found])
    return best


def nearest(vectors: DataFrame, is_query: str, k: int = 5, query_block: int = 4096, block: int = 8192) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (``vec_id``, ``embedding``) for every row where ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. Vectors that are
    null or zero, or hold a null or non-finite component, take no part. Vectors are compared with those
    of their own length only. Rows repeated under one id count once. An empty table gives an empty result.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    clean = (vectors.select("vec_id", numbers.alias("embedding")).filter("vec_id IS NOT NULL").filter(usable)
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    total, asked = vectors.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    blocks, query_blocks = max(1, math.ceil(total / block)), max(1, math.ceil(asked / query_block))
    size = F.size("embedding").alias("size")

    def dealt(own: str, n: int, other: str, m: int) -> list:
        """A row's own block, and every block of the other side that it must meet."""
        return [F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)]

    queries = clean.filter(is_query).select("vec_id", "embedding", size, *dealt("q", query_blocks, "c", blocks))
    candidates = clean.select("vec_id", "embedding", size, *dealt("c", blocks, "q", query_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids = left["vec_id"].to_numpy()
        found = search_block(query_ids, np.stack(left["embedding"]), right["vec_id"].to_numpy(),
                             np.stack(right["embedding"]), k)
        rows = [(i, other, -score) for i, hits in zip(query_ids.tolist(), found, strict=True) for score, other in hits]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["size", "q", "c"]
    found = (queries.withColumn("c", F.col("c").cast("long")).groupBy(keys)
             .cogroup(candidates.withColumn("q", F.col("q").cast("long")).groupBy(keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    # At most k rows per query and block meet here.
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k).alias("hits"))
    return (ranked.select("query_id", F.posexplode("hits").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.away")).alias("score")))
