"""Evaluate expensive columns exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[Column | str], **exprs: Column) -> DataFrame:
    """Compute expensive columns once, behind a generator boundary.

    Spark may copy a column's expression into filters it infers and pushes
    down, or into later projections and lambdas; for a regex over a whole
    file that repeats the parse. Columns produced by a generator are
    attributes of their own: nothing is pushed below it or inlined across it.
    The outer form keeps Spark from inferring a size filter on the array.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline_outer(packed))
