"""Surrogate keys and key checks.

Gapless ids 1..n in a total order are normally a global ``row_number()``,
which pulls every row into one task. Here rows are grouped into buckets by an
expression that is monotone in the order (for example entry, column and a
coarse range of line numbers). Offsets come in two steps: only sums over ranges
of the first bucket value are ordered globally, and bucket counts are added up
within each range. Rows are numbered within their bucket in parallel. A hot entry splits over many line-range buckets,
so no task holds more than one bucket's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.operators.lineage import cut_lineage

# Rows that share a bucket are numbered in one task; line-range buckets hold
# at most this many consecutive order values.
BUCKET_SPAN = 1 << 16

# First bucket values (such as entry numbers) that share one range of offsets.
RANGE_SPAN = 256


def span_bucket(c: Column | str, span: int = BUCKET_SPAN) -> Column:
    """A monotone bucket of a numeric order column: floor(c / span)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(span))


def assign_ids(df: DataFrame, order: Sequence[Column | str], buckets: Sequence[Column],
               id_col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-task sort.

    ``order`` must be a total order (ties make ids depend on scheduling) and
    ``buckets`` must be monotone in it: sorting by the buckets and then by
    ``order`` must equal sorting by ``order``. The first bucket must be a number.
    Ids do not depend on how the input is partitioned.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    tagged = df.withColumns({n: b for n, b in zip(names, buckets)})
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per bucket, read three times below.
    counts = cut_lineage(counts.withColumn("_range", F.coalesce(span_bucket(names[0], RANGE_SPAN), F.lit(-1 << 62))))
    ranges = counts.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_base"))
    before = Window.partitionBy("_range").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.join(ranges, "_range").select(
        *[F.col(n).alias(f"{n}_o") for n in names],
        (F.col("_base") + F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_offset"))
    cond = [tagged[n].eqNullSafe(offsets[f"{n}_o"]) for n in names]
    joined = tagged.join(offsets, cond, "inner").drop(*[f"{n}_o" for n in names])
    within = Window.partitionBy(*names).orderBy(*order)
    numbered = joined.withColumn(
        id_col, (F.col("_offset") + F.row_number().over(within) + F.lit(start - 1)).cast("long"))
    return numbered.drop(*names, "_offset")


def next_id(table: DataFrame, id_col: str = "id") -> int:
    """1 + the greatest id of an existing table (1 when it is empty)."""
    top = table.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that are null or held by more than one row, with their row counts."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    return grouped.where((F.col("occurrences") > 1) | any_null)


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` has no parent row (null references pass)."""
    refs = child.where(F.col(fk).isNotNull())
    return refs.join(parent.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_anti")
