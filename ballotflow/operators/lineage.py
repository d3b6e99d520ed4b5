"""Where intermediate tables go, and cutting lineage of iterative plans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables.

    Taken from the session: ``spark.checkpoint.dir`` when set; otherwise a
    folder below ``spark.sql.warehouse.dir`` (shared on a cluster), which is
    then also registered as the checkpoint folder so that lineage can be cut.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ballotflow_checkpoints"
        on_one_machine = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
        if root.startswith("file:") and not on_one_machine:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a fresh plan from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its folder is missing or still empty; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
