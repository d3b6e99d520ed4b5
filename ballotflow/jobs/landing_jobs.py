"""Jobs over the landing folder: catalogue, profiles, parsed cells and cleaning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ballotflow.functions.text import MISSING_TOKENS, clean_text, strip_unicode
from ballotflow.jobs.common import read_table
from ballotflow.operators.cleaning import clean_records, explode_headers, header_names, is_empty_line
from ballotflow.plans.landing import kept_records, parse_csv, parse_landing
from ballotflow.sources import landing as src
from ballotflow.sources import workbooks


def catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files the cleaner handles, with their sizes."""
    return src.catalog_files(read_table(spark, tables_dir, "raw_files"))


def profile_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charset of every landing CSV, decided from its bytes."""
    return src.profile_encodings(read_table(spark, tables_dir, "raw_files"))


def profile_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimiter and header field count of every landing CSV."""
    return src.profile_delimiters(read_table(spark, tables_dir, "raw_files"))


def read_csv_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every readable landing CSV, each file with its own header."""
    return src.read_csv_cells(read_table(spark, tables_dir, "raw_files"))


def infer_column_types(cells: DataFrame) -> DataFrame:
    """Type of each (path, position) from its values: bigint, double or string.

    Missing-value tokens and nulls are ignored; an all-missing column is double.
    """
    s = strip_unicode("value")
    present = F.col("value").isNotNull() & ~s.isin(list(MISSING_TOKENS))
    agg = cells.groupBy("path", "position").agg(
        F.first("column_name").alias("column_name"),
        F.count(F.when(present, 1)).alias("non_null"),
        F.bool_and(~present | s.rlike(INTEGER_PATTERN)).alias("_int"),
        F.bool_and(~present | s.rlike(DECIMAL_PATTERN)).alias("_dec"))
    inferred = (F.when((F.col("non_null") > 0) & F.col("_int"), F.lit("bigint"))
                .when(F.col("_dec"), F.lit("double")).otherwise(F.lit("string")))
    return agg.select("path", "position", "column_name", inferred.alias("inferred_type"), "non_null")


def read_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and non-missing count of every landing CSV column."""
    return infer_column_types(src.read_csv_cells(read_table(spark, tables_dir, "raw_files")))


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the first sheet of every landing workbook."""
    return workbooks.read_workbooks(read_table(spark, tables_dir, "raw_files"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised, de-duplicated header names of every parsed landing file."""
    land = parse_landing(read_table(spark, tables_dir, "raw_files"))
    return explode_headers(land.files.select("path", "header"))


def header_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layouts of the landing CSVs: files per (charset, delimiter, normalised header)."""
    files = header_names(parse_csv(read_table(spark, tables_dir, "raw_files")).files)
    return files.groupBy("charset", "delimiter", F.col("names").alias("header")).agg(
        F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"))


def clean_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed CSV cell cleaned: U+FFFD removed, stripped, tokens null."""
    cells = src.read_csv_cells(read_table(spark, tables_dir, "raw_files"))
    return cells.select("path", "line", "position", clean_text("value").alias("value"))


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed landing CSV: data lines and lines whose cleaned values are all null."""
    land = parse_csv(read_table(spark, tables_dir, "raw_files"))
    counts = clean_records(land.records).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(is_empty_line(), 1)).alias("empty_lines"))
    return land.files.join(counts, "path", "left").select(
        "path", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("empty_lines", F.lit(0)).cast("long").alias("empty_lines"))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty lines of every landing CSV, first occurrence and copy count."""
    land = parse_csv(read_table(spark, tables_dir, "raw_files"))
    return kept_records(land.records).select("path", "line", "copies")
