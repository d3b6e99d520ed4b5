"""Landing folder as tables: one header row per file and one record row per line.

CSV and ``.xlsx`` files end up in the same shape so that cleaning, header
normalisation and reshaping treat them alike:

* files: ``path, name, kind, charset, delimiter, header`` (one row per parsed file)
* records: ``path, line, fields`` (fields aligned with the header)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.operators.cleaning import clean_records, dedup_rows, header_names, is_empty_line
from ballotflow.sources.landing import csv_records, fit_to_header, parsed_csv_files, record_rows
from ballotflow.sources.workbooks import workbook_rows, xlsx_files


@dataclass
class Landing:
    """Parsed landing files and their records."""

    files: DataFrame
    records: DataFrame


def parse_csv(raw: DataFrame) -> Landing:
    """Parse every readable landing CSV into a header row and aligned records.

    The header comes from a parse of the first record only, so plans that
    need headers and records do not cut every file's records twice.
    """
    files = parsed_csv_files(raw).select("path", "name", F.lit("csv").alias("kind"), "charset", "delimiter",
                                         "header")
    return Landing(files, csv_records(record_rows(raw)))


def parse_workbooks(raw: DataFrame) -> Landing:
    """Parse every readable landing ``.xlsx`` (first sheet, first row as header)."""
    rows = workbook_rows(xlsx_files(raw)).where(F.col("error").isNull())
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    files = rows.groupBy("path").agg(F.first(header).alias("header"))
    files = files.select("path", F.substring_index("path", "/", -1).alias("name"), F.lit("xlsx").alias("kind"),
                         F.lit(None).cast("string").alias("charset"), F.lit(None).cast("string").alias("delimiter"),
                         "header")
    records = rows.where(F.col("values").isNotNull()).select(
        "path", F.col("row").alias("line"), fit_to_header(F.col("values"), header).alias("fields"))
    return Landing(files, records)


def parse_landing(raw: DataFrame, workbooks: bool = True) -> Landing:
    """CSV files, and optionally ``.xlsx`` workbooks, as one set of files and records."""
    csv = parse_csv(raw)
    if not workbooks:
        return csv
    xlsx = parse_workbooks(raw)
    return Landing(csv.files.unionByName(xlsx.files), csv.records.unionByName(xlsx.records))


def kept_records(records: DataFrame) -> DataFrame:
    """Cleaned records without empty lines, one row per distinct line (first kept).

    Columns: path, line (first occurrence), values (cleaned), copies.
    """
    cleaned = clean_records(records)
    return dedup_rows(cleaned.where(~is_empty_line()))


def named_files(files: DataFrame) -> DataFrame:
    """Files with normalised header ``names`` and ``snake_names``."""
    return header_names(files)
