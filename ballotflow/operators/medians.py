"""Exact medians of groups of any size.

A group that fits in one task is sorted there. A larger one is never gathered: its
values are counted in ranges, the range that holds the middle is narrowed down, and
only what is left in it is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.operators.lineage import cut_lineage

SORTED_VALUES = 100_000  # values of one group that are sorted in one task
RANGES = 1024
MAX_BROADCAST_GROUPS = 500_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of a table with one row per group; null keys match each other.

    A small table of groups is sent to the rows, so that rows of a large group stay spread.
    """
    renamed = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    if groups.count() <= MAX_BROADCAST_GROUPS:
        renamed = F.broadcast(renamed)
    return rows.join(renamed, [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]).drop(*[f"_group_{k}" for k in keys])


def exact_medians(values: DataFrame, keys: Sequence[str], value: str, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """(keys, median): the middle value of each group, or the mean of the two middle ones.

    ``value`` holds finite numbers, no nulls; ``values`` is read several times. Each round
    splits what is left of a large group into ``RANGES`` ranges, of which its smallest and
    greatest value never share one, so the search ends whatever the values are.
    """
    keys = list(keys)
    v = F.col(value)
    middle = values.groupBy(*keys).agg(F.count("*").alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    # _first and _second: how many of the values from _lo to _hi stand before the two middle ones.
    left = cut_lineage(middle.select(*keys, "_n", "_lo", "_hi", F.expr("(_n - 1) div 2 AS _first"), F.expr("_n div 2 AS _second")))
    open_groups = (F.col("_n") > sorted_values) & (F.col("_lo") < F.col("_hi"))
    found = []
    while True:
        inside = join_groups(values.select(*keys, value), left, keys).where(v.between(F.col("_lo"), F.col("_hi")))
        ordered = inside.where(~open_groups & (F.col("_lo") < F.col("_hi"))).groupBy(*keys, "_first", "_second").agg(
            F.sort_array(F.collect_list(v)).alias("_sorted"))
        found.append(ordered.select(*keys, ((F.get("_sorted", F.col("_first")) + F.get("_sorted", F.col("_second"))) / 2).alias("median")))
        found.append(left.where(F.col("_lo") == F.col("_hi")).select(*keys, F.col("_lo").alias("median")))
        if left.where(open_groups).isEmpty():
            break
        place = F.least(F.floor((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * RANGES), F.lit(RANGES - 1))
        counts = inside.where(open_groups).groupBy(*keys, "_first", "_second", place.alias("_range")).agg(
            F.count("*").alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
        before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_n")
        counts = counts.withColumn("_before", before)

        def holds(rank: str):
            return (F.col("_before") <= F.col(rank)) & (F.col(rank) < F.col("_before") + F.col("_n"))

        around = cut_lineage(counts.where(holds("_first") | holds("_second")))
        # Middle values in two ranges are the last of one and the first of the other.
        apart = around.where(~(holds("_first") & holds("_second"))).groupBy(*keys).agg(
            ((F.max(F.when(holds("_first"), F.col("_hi"))) + F.max(F.when(holds("_second"), F.col("_lo")))) / 2).alias("median"))
        found.append(apart)
        left = around.where(holds("_first") & holds("_second")).select(
            *keys, "_n", "_lo", "_hi", *[(F.col(r) - F.col("_before")).alias(r) for r in ("_first", "_second")])
    medians = found[0]
    for part in found[1:]:
        medians = medians.unionByName(part)
    return cut_lineage(medians)


def with_median_deviation(values: DataFrame, keys: Sequence[str], value: str, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """Add each row's group ``median`` and ``mad``, the median of the group's absolute differences from it."""
    centred = join_groups(values, exact_medians(values, keys, value, sorted_values), keys)
    distances = centred.select(*keys, F.abs(F.col(value) - F.col("median")).alias("_distance"))
    mad = exact_medians(distances, keys, "_distance", sorted_values).withColumnRenamed("median", "mad")
    return join_groups(centred, mad, keys)
