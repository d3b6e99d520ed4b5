"""Shared helpers for jobs that take ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ballotflow.operators.lineage import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``.

    The landing listing is spread over the cluster by path when its scan has
    fewer partitions than the session's parallelism (a few large row groups of
    file contents would otherwise parse in a handful of tasks). A scan that is
    already split wide enough is left as it is, so large folders add no shuffle.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    if name in SPREAD_TABLES:
        width = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < width:
            df = df.repartition(width, "path")
    return df


# Tables whose rows are whole files, parsed one row at a time.
SPREAD_TABLES = ("raw_files",)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet below the checkpoint root for all steps that read them."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
