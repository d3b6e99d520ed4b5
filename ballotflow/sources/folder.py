"""Landing a folder of delivered files: every file once, under its own name.

Spark's file sources pass over names that begin with '_' or '.', so files are listed
and read with ``pyarrow.fs``, which takes local folders and the usual cluster and
cloud addresses. Folders are listed and files are read by the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.operators.lineage import cut_lineage, read_if_present

BATCH_BYTES = 32 << 20
TASK_BYTES = 256 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(name, length) of all files in ``folder`` and below; names are relative to it and unescaped.

    The driver lists only what lies directly in the folder; each folder there is listed by a task.
    """
    system, base = fs.FileSystem.from_uri(folder)
    top = [(f.path, f.type == fs.FileType.Directory, f.size) for f in system.get_file_info(fs.FileSelector(base))]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, is_folder, size in batch.itertuples(index=False):
                files = [(path, size)]
                if is_folder:
                    below = system.get_file_info(fs.FileSelector(path, recursive=True))
                    files = [(f.path, f.size) for f in below if f.type == fs.FileType.File]
                yield pd.DataFrame([(p[len(base.rstrip("/")) + 1:], n) for p, n in files], columns=["name", "length"])

    found = spark.createDataFrame(top, "path string, is_folder boolean, size long")
    return found.repartition(spark.sparkContext.defaultParallelism).mapInPandas(listed, "name string, length long")


def read_files(files: DataFrame, folder: str, root: str) -> DataFrame:
    """The files ``name`` of ``folder`` as rows of a landing table: path, modificationTime, length, content.

    ``path`` is ``root`` and the name. A single file must fit in one row (2 GB).
    """
    columns = ["path", "micros", "length", "content"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for name in batch["name"]:
                path = f"{base.rstrip('/')}/{name}"
                with system.open_input_stream(path) as stream:
                    content = stream.read()
                rows.append((root + name, system.get_file_info(path).mtime_ns // 1000, len(content), content))
                held += len(content)
                if held > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    found = files.select("name").mapInPandas(read, "path string, micros long, length long, content binary")
    return found.select("path", F.timestamp_micros("micros").alias("modificationTime"), "length", "content")


def land_new_files(spark: SparkSession, folder: str, table: str, root: str) -> int:
    """Append to the landing table at ``table`` the files of ``folder`` that it lacks; returns their number.

    Landed rows stay as they are. Each file is one row, so a run that stopped midway is
    completed by the next one. Without new files nothing is written.
    """
    files = list_files(spark, folder)
    landed = read_if_present(lambda: spark.read.parquet(table))
    if landed is not None:
        names = landed.select(F.substring("path", len(root) + 1, 1 << 30).alias("name"))
        files = files.join(names, "name", "left_anti")
    files = cut_lineage(files)
    count, size = files.agg(F.count("*"), F.sum("length")).first()
    if count:
        tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
        read_files(files.repartition(tasks, "name"), folder, root).write.mode("append").parquet(table)
    return count
