"""Structured Streaming versions of the folder cleaner, the municipal load and vote totals.

Each stream reads its table as files arrive, keeps progress in a checkpoint
below the session's checkpoint root, and writes every micro-batch to its own
``batch=<id>`` (or ``epoch=<id>``) folder with overwrite. A replayed batch
after a restart rewrites exactly that folder, so nothing is counted twice and
nothing is lost; readers take all batches (facts) or the latest (snapshots).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from ballotflow.functions.numbers import count_problem
from ballotflow.jobs.common import read_table, scratch_dir
from ballotflow.operators.lineage import read_if_present
from ballotflow.plans import folder
from ballotflow.plans import municipal as mun
from ballotflow.plans import presidential as pres
from ballotflow.plans.landing import parse_landing


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream of arriving Parquet files."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _earlier(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when there are none)."""
    df = read_if_present(lambda: spark.read.parquet(root))
    return None if df is None else df.where(F.col("batch") < batch_id).drop("batch")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# -- live presidential vote totals ---------------------------------------------------------------

def live_vote_totals(returns: DataFrame, layout: pres.Layout, labels: DataFrame, entries: DataFrame) -> DataFrame:
    """Running totals per (annee, num_tour, candidat_id) over a stream of returns rows.

    A row equal, after text cleaning and apart from line_no, to an earlier row
    of its source counts once; counts that cannot load count nowhere.
    """
    tagged = returns.join(F.broadcast(entries), "source_file")
    members = layout.member_columns()
    cleaned = tagged.select("entry_id", "source_file", "annee", "num_tour", "line_no",
                            *[layout.cleaned_member(c).alias(c) for c in members])
    # The state that recognises repeated lines holds a checksum of each, not the line.
    once = cleaned.withColumn("line_sum", F.sha2(F.to_json(F.struct(*members)), 256)).dropDuplicates(["entry_id", "line_sum"])
    cells = once.select("entry_id", "annee", "num_tour", F.explode(layout.candidate_cells()).alias("cell"))
    cells = cells.select("entry_id", "annee", "num_tour", "cell.position", "cell.nb_voix")
    cells = cells.join(F.broadcast(labels.select("entry_id", "position", "candidat_id")), ["entry_id", "position"])
    cells = cells.where(F.col("candidat_id").isNotNull() & count_problem("nb_voix").isNull())
    return cells.groupBy("annee", "num_tour", "candidat_id").agg(
        F.coalesce(F.sum("nb_voix"), F.lit(0.0)).cast("long").alias("votes"), F.count(F.lit(1)).alias("lines"))


def live_vote_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the presidential returns into a fresh totals table; return its final snapshot."""
    return live_vote_totals_to(spark, tables_dir, scratch_dir(spark, "live-vote-totals"))


def live_vote_totals_to(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Add the returns that have arrived since the last call to the totals below ``out``; return them.

    Progress is kept in ``out`` too, so a restart counts every line exactly once.
    """
    from ballotflow.jobs.presidential_jobs import presidential

    p = presidential(spark, tables_dir)
    totals = live_vote_totals(stream_table(spark, tables_dir, "presidential_returns"), p.layout, p.labels,
                              p.layout.entries(spark))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(os.path.join(out, "snapshots"), batch_id))

    _run(totals.writeStream.outputMode("complete").foreachBatch(write), os.path.join(out, "checkpoint"))
    snaps = spark.read.parquet(os.path.join(out, "snapshots"))
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch").select(
        F.col("annee").cast("int"), F.col("num_tour").cast("int"), F.col("candidat_id").cast("long"), "votes", "lines")


# -- municipal facts as files arrive -------------------------------------------------------------

def municipal_batch_writer(spark: SparkSession, manifest: DataFrame, resolved: DataFrame, out: str):
    """foreachBatch function appending each batch's municipal facts with continuing ids."""
    facts_root, files_root = os.path.join(out, "facts"), os.path.join(out, "files")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = _earlier(spark, files_root, batch_id)
        arrived = batch.dropDuplicates(["path"])
        if seen is not None:
            arrived = arrived.join(seen, "path", "left_anti")
        m = mun.municipal_inputs(arrived, manifest)
        earlier = _earlier(spark, facts_root, batch_id)
        start = 1 if earlier is None else 1 + (earlier.agg(F.max("id")).first()[0] or 0)
        facts = mun.number_municipal(mun.slate_facts(m, resolved), start=start)
        facts.write.mode("overwrite").parquet(_batch_path(facts_root, batch_id))
        arrived.select("path").write.mode("overwrite").parquet(_batch_path(files_root, batch_id))

    return write


def municipal_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load municipal facts from the landing stream; return the whole fact table."""
    from ballotflow.jobs.municipal_jobs import resolved_keys

    out = scratch_dir(spark, "municipal-stream")
    raw = stream_table(spark, tables_dir, "raw_files")
    writer = municipal_batch_writer(spark, read_table(spark, tables_dir, "file_manifest"),
                                    resolved_keys(spark, tables_dir), out)
    _run(raw.writeStream.foreachBatch(writer), os.path.join(out, "checkpoint"))
    return spark.read.parquet(os.path.join(out, "facts")).drop("batch")


# -- folder cleaning as files arrive -------------------------------------------------------------

FORMATS = ["csv", "xlsx"]  # a stem that comes in both is ambiguous, and neither file counts
STEM = r"\.[^./]*$"  # what a path has after its stem

# Groups of stems that share one piece of state. Python is called once for each group that a
# batch brings files for, which takes far longer than looking at a file.
STEM_GROUPS = 2048


def arrivals(raw: DataFrame) -> DataFrame:
    """Each file of a landing stream once, with ``clash``: whether its stem has come in two formats.

    When the second format arrives, earlier files of the stem come again, without content. The
    stream's state holds the paths seen of each group of stems, so no batch looks through earlier ones.
    """
    columns = ["path", "modificationTime", "length", "content", "clash"]

    def arrive(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = list(state.get[0]) if state.exists else []
        rows = pd.concat(list(batches)).drop_duplicates("path")
        rows = rows[~rows["path"].isin(seen)]
        state.update(([*seen, *rows["path"]],))
        files = pd.DataFrame({"path": [*seen, *rows["path"]], "new": [False] * len(seen) + [True] * len(rows)}).astype({"path": object})
        files["stem"] = files["path"].str.replace(STEM, "", regex=True)
        formats = files["path"].str.rsplit(".", n=1).str[-1]
        files = files.assign(format=formats.where(formats.isin(FORMATS)))
        clash = files["format"].notna() & (files.groupby("stem")["format"].transform("nunique") == 2)
        before = files[~files["new"]].groupby("stem")["format"].nunique()
        again = files.loc[clash & ~files["new"] & (files["stem"].map(before) < 2), "path"]
        yield rows.assign(clash=clash[files["new"]].to_numpy())[columns]
        if len(again):
            yield pd.DataFrame([(p, None, None, None, True) for p in again], columns=columns)

    group = F.pmod(F.xxhash64(F.regexp_replace("path", STEM, "")), F.lit(STEM_GROUPS))
    return raw.select(*columns[:-1], group.alias("stems")).groupBy("stems").applyInPandasWithState(
        arrive, "path string, modificationTime timestamp, length long, content binary, clash boolean",
        "paths array<string>", "append", "NoTimeout")


def clean_batch_writer(spark: SparkSession, out: str):
    """foreachBatch function for ``arrivals``: cleans new files and logs what has changed, nothing else.

    ``status`` gets the rows of new files, ``withdrawn`` the earlier files that clash from now on.
    """
    status_root, files_dir = os.path.join(out, "status"), os.path.join(out, "files")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = batch.where(F.col("content").isNotNull())
        land = parse_landing(arrived.drop("clash"))
        # Read twice: for the counts, and to be written.
        lines = folder.distinct_lines(land).persist()
        new = folder.folder_status(arrived.drop("clash"), land, lines).join(arrived.select("path", "clash"), "path")
        counts = [F.when(~F.col("clash"), F.col(c)).alias(c) for c in ("columns", "rows_read", "rows_written")]
        new.select("path", "out_name", F.when(F.col("clash"), "clash").otherwise(F.col("status")).alias("status"), "charset", "delimiter",
                   *counts).write.mode("overwrite").parquet(_batch_path(status_root, batch_id))
        batch.where(F.col("content").isNull()).select("path").write.mode("overwrite").parquet(
            _batch_path(os.path.join(out, "withdrawn"), batch_id))
        folder.write_clean_files(folder.clean_lines(land, lines, spark.read.parquet(_batch_path(status_root, batch_id))), files_dir)
        lines.unpersist()
        batch.unpersist()

    return write


def clean_status(spark: SparkSession, out: str) -> DataFrame:
    """The present status of every file cleaned below ``out``, from the log of changes."""
    withdrawn = spark.read.parquet(os.path.join(out, "withdrawn")).select("path", F.lit(True).alias("gone"))
    log = spark.read.parquet(os.path.join(out, "status")).drop("batch").join(withdrawn, "path", "left")
    counts = [F.when(F.col("gone").isNull(), F.col(c)).alias(c) for c in ("columns", "rows_read", "rows_written")]
    return log.select("path", "out_name", F.when(F.col("gone"), "clash").otherwise(F.col("status")).alias("status"), "charset",
                      "delimiter", *counts)


def cleaned_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines of all valid outputs below ``out``: those of files whose present status is ok, not withdrawn ones."""
    valid = clean_status(spark, out).where(F.col("status") == "ok").select(
        "path", folder.file_key("path").alias("file_key"))
    return spark.read.text(os.path.join(out, "files")).join(valid, "file_key").select("path", "out_name", "value")


def clean_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean landing files as they arrive; return the final status report."""
    out = scratch_dir(spark, "clean-stream")
    raw = arrivals(stream_table(spark, tables_dir, "raw_files"))
    _run(raw.writeStream.foreachBatch(clean_batch_writer(spark, out)), os.path.join(out, "checkpoint"))
    return clean_status(spark, out)
