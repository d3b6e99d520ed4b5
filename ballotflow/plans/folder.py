"""Clean every result file of a landing folder on its own into a UTF-8 CSV.

A status row per file says whether it was cleaned ('ok'), skipped
('unsupported' legacy .xls, 'clash' when a stem arrives as both .csv and
.xlsx) or failed ('error'). Cleaned files are written in one distributed job:
each output's lines are brought to one task and written in line order, the
header first. The task puts each finished file in its place itself, so nothing
is left to do on the driver for every file. Outputs stand at ``<out_dir>/out_name=<name>/file_key=<key>/part-0.txt``. The key is a
hash of the source path, so files of one name from several folders stay apart.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.jobs.common import scratch_dir
from ballotflow.operators.cleaning import clean_records, dedup_rows, is_empty_line
from ballotflow.operators.lineage import read_if_present
from ballotflow.plans.landing import Landing, named_files, parse_landing
from ballotflow.sources.landing import catalog_files, profiled_csv_files
from ballotflow.sources.workbooks import workbook_rows, xlsx_files

BOM = "\ufeff"


def file_key(path: Column | str) -> Column:
    """The key of a source file in the output folder."""
    return F.md5(path)


def _stem(path: Column) -> Column:
    return F.regexp_replace(path, r"\.[^./]*$", "")


def distinct_lines(land: Landing) -> DataFrame:
    """Distinct cleaned lines of every parsed file, empty ones included, and how many lines each stands for."""
    return dedup_rows(clean_records(land.records))


def folder_status(raw: DataFrame, land: Landing, lines: DataFrame) -> DataFrame:
    """One status row per catalogued file, with its profile and line counts when ok; ``lines`` are its ``distinct_lines``."""
    cat = catalog_files(raw)
    cat = cat.withColumn("_stem", _stem(F.col("path")))
    kinds = Window.partitionBy("_stem")
    clash = (F.size(F.collect_set(F.when(F.col("extension").isin("csv", "xlsx"), F.col("extension"))).over(kinds)) >= 2) \
        & F.col("extension").isin("csv", "xlsx")
    cat = cat.withColumn("_clash", clash)
    prof = profiled_csv_files(raw).select("path", "charset", "has_nul", "delimiter")
    bad_books = workbook_rows(xlsx_files(raw)).where(F.col("error").isNotNull()).select(
        "path", F.lit(True).alias("_unreadable")).distinct()
    per_file = lines.groupBy("path").agg(F.sum("copies").alias("rows_read"), F.count_if(~is_empty_line()).alias("rows_written"))
    files = land.files.select("path", F.size("header").alias("_cols"))
    j = (cat.join(prof, "path", "left").join(bad_books, "path", "left").join(files, "path", "left")
         .join(per_file, "path", "left"))
    status = (F.when(F.col("extension") == "xls", F.lit("unsupported"))
              .when(F.col("_clash"), F.lit("clash"))
              .when((F.col("length") == 0) | F.coalesce(F.col("has_nul"), F.lit(False))
                    | F.coalesce(F.col("_unreadable"), F.lit(False)) | F.col("_cols").isNull(), F.lit("error"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    out_name = F.concat(F.regexp_replace(F.col("name"), r"\.[^.]*$", ""), F.lit("_clean.csv"))
    return j.select("path", out_name.alias("out_name"), status.alias("status"),
                    F.when(F.col("extension") == "csv", F.col("charset")).alias("charset"),
                    F.when(F.col("extension") == "csv", F.col("delimiter")).alias("delimiter"),
                    F.when(ok, F.col("_cols")).cast("int").alias("columns"),
                    F.when(ok, F.coalesce("rows_read", F.lit(0))).cast("long").alias("rows_read"),
                    F.when(ok, F.coalesce("rows_written", F.lit(0))).cast("long").alias("rows_written"))


def csv_field(v: Column) -> Column:
    """One CSV field: empty for null, quoted (quotes doubled) if it holds a comma, quote or line break."""
    return (F.when(v.isNull(), F.lit(""))
            .when(v.rlike('[",\\r\\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
            .otherwise(v))


def clean_lines(land: Landing, lines: DataFrame, status: DataFrame) -> DataFrame:
    """(out_name, file_key, seq, text): the header line (seq 0, with a BOM) and kept lines of every ok file in ``status``."""
    ok = status.where(F.col("status") == "ok").select("path", "out_name", file_key("path").alias("file_key"))
    files = named_files(land.files).join(ok, "path")
    header = files.select("out_name", "file_key", F.lit(0).cast("long").alias("seq"),
                          F.concat(F.lit(BOM), F.concat_ws(",", F.transform("names", csv_field))).alias("text"))
    kept = lines.where(~is_empty_line()).join(ok, "path")
    body = kept.select("out_name", "file_key", F.col("line").alias("seq"),
                       F.concat_ws(",", F.transform("values", csv_field)).alias("text"))
    return header.unionByName(body)


def write_clean_files(lines: DataFrame, out_dir: str) -> None:
    """Write each output as one UTF-8 file, header first, replacing only the outputs written.

    A file gets its name once it is whole, so a stopped run leaves no partial outputs.
    """
    # What Spark escapes in folder names that hold column values.
    special = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(out_dir)
        at = stream = part = None
        written = 0

        def finish() -> None:
            stream.close()
            system.move(part, f"{part.rpartition('/')[0]}/part-0.txt")

        for batch in batches:
            for keys, texts in batch.groupby(["out_name", "file_key"], sort=False)["text"]:
                if keys != at:
                    if stream:
                        finish()
                    folder = f"{base.rstrip('/')}/out_name={special.sub(lambda c: f'%{ord(c[0]):02X}', keys[0])}/file_key={keys[1]}"
                    system.create_dir(folder, recursive=True)
                    at, part = keys, f"{folder}/.{uuid.uuid4().hex}"
                    stream = system.open_output_stream(part)
                    written += 1
                stream.write("".join(f"{t}\n" for t in texts).encode())
        if stream:
            finish()
        yield pd.DataFrame({"written": [written]})

    system, base = fs.FileSystem.from_uri(out_dir)
    system.create_dir(base, recursive=True)
    keys = ["out_name", "file_key"]
    ordered = lines.repartition(*keys).sortWithinPartitions(*keys, "seq").select(*keys, "text")
    ordered.mapInPandas(write, "written long").agg(F.sum("written")).collect()


def written_outputs(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Keys of the outputs already present below ``out_dir``, from its file listing only; None if there are none."""
    listed = read_if_present(lambda: spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(out_dir))
    if listed is None or "file_key" not in listed.columns:
        return None
    return listed.select(F.col("file_key").cast("string").alias("file_key")).distinct()


def clean_folder(raw: DataFrame, out_dir: str, resume: bool = False) -> DataFrame:
    """Clean every landing file into ``out_dir`` and return the status report.

    A rerun rewrites every ok output with identical content. With ``resume``, outputs already
    written are left alone, so a stopped run goes on with the files that are missing.
    """
    spark = raw.sparkSession
    report = scratch_dir(spark, "folder-status")
    land = parse_landing(raw)
    # Read twice: for the counts, and to be written.
    lines = distinct_lines(land).persist()
    folder_status(raw, land, lines).write.parquet(report)
    status = missing = spark.read.parquet(report)
    done = written_outputs(spark, out_dir) if resume else None
    if done is not None:
        missing = status.join(done, file_key(status["path"]) == done["file_key"], "left_anti")
    write_clean_files(clean_lines(land, lines, missing), out_dir)
    lines.unpersist()
    return status
