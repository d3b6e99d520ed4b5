"""Record-level cleaning operators: header names, cell text, empty and repeated lines.

Records are ``(path, line, fields)`` rows whose ``fields`` array is aligned
with the file's header, so cleaning a line is one array expression and the
only shuffle is the one that brings equal lines of a file together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.operators.boundary import evaluate_once
from ballotflow.functions.text import clean_array, dedupe_names, header_name, snake


def header_names(files: DataFrame, header_col: str = "header") -> DataFrame:
    """Add ``names`` (stripped, lower-cased, made unique) and ``snake_names``.

    Names that collide after normalisation get ``_2``, ``_3`` ... suffixes in
    position order; the first occurrence keeps its name.
    """
    names = dedupe_names(F.transform(F.col(header_col), header_name))
    named = evaluate_once(files, files.columns, names=names)
    return named.withColumn("snake_names", F.transform("names", snake))


def explode_headers(files: DataFrame) -> DataFrame:
    """One row per (path, position) of a file's header: raw_name, name, snake_name."""
    named = header_names(files)
    return named.select("path", F.posexplode(F.arrays_zip("header", "names", "snake_names")).alias("p", "h")).select(
        "path", (F.col("p") + 1).cast("int").alias("position"), F.col("h.header").alias("raw_name"),
        F.col("h.names").alias("name"), F.col("h.snake_names").alias("snake_name"))


def clean_records(records: DataFrame) -> DataFrame:
    """Add ``values``: every field with U+FFFD removed, stripped, missing tokens as null."""
    return records.withColumn("values", clean_array("fields"))


def is_empty_line(values: str = "values"):
    """True when every cleaned value of the line is null."""
    return F.forall(F.col(values), lambda x: x.isNull())


def drop_empty_rows(records: DataFrame) -> DataFrame:
    """Keep lines with at least one non-null cleaned value."""
    return records.where(~is_empty_line())


def dedup_rows(records: DataFrame) -> DataFrame:
    """Collapse lines of one file equal at every position (nulls equal).

    Keeps the first occurrence's ``line`` and the number of lines it stands
    for in ``copies``. Lines of different files never merge. The group key is
    (path, values): a file's lines spread over tasks by content, so a large
    file or a hot folder does not land in one task.
    """
    return records.groupBy("path", "values").agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("copies"))
