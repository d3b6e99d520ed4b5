"""Landing-folder reader: catalogue, charset and delimiter profiles, CSV records.

The landing folder arrives as a binary-file listing (``path``,
``modificationTime``, ``length``, ``content``), as ``sources.folder`` lands it. Each file is its own table with
its own charset, delimiter and header, so everything here is computed per row
(per file) with JVM expressions: the profile needs no shuffle, and CSV records
are cut from the decoded text with Java regular expressions rather than a
Python parser. A file never spans two rows, so one task holds one file at most
and the work spreads over as many tasks as there are files.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ballotflow.operators.boundary import evaluate_once

# Executors unpickle this module's Python helpers by value, so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV, XLSX, XLS = "csv", "xlsx", "xls"

# Charset names reported by the profile.
UTF8_BOM, UTF16, UTF8, CP1252, LATIN1 = "UTF-8-BOM", "UTF-16", "UTF-8", "windows-1252", "ISO-8859-1"

# Delimiters in the order they are tried on the header line.
DELIMITERS = (";", ",", "\t", "|")

# Windows-1252 characters for bytes 0x80-0x9F, in byte order; 0x81, 0x8D,
# 0x8F, 0x90 and 0x9D are undefined in that charset and keep their Latin-1 value.
CP1252_BYTES = "\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f"
CP1252_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def extension_of(name: Column) -> Column:
    """'csv', 'xlsx' or 'xls' for a case-sensitive suffix match, else null."""
    return (F.when(name.endswith(".csv"), F.lit(CSV))
            .when(name.endswith(".xlsx"), F.lit(XLSX))
            .when(name.endswith(".xls"), F.lit(XLS)))


# Reference SQL (DuckDB) for the catalogue: case-sensitive suffixes, byte length of the content.
CATALOG_FILES_SQL = """
SELECT path, name,
       CASE WHEN name LIKE '%.csv' THEN 'csv' WHEN name LIKE '%.xlsx' THEN 'xlsx' ELSE 'xls' END AS extension,
       CAST(octet_length(content) AS BIGINT) AS length
FROM (SELECT path, content, regexp_extract(path, '[^/]*$') AS name FROM raw_files)
WHERE name LIKE '%.csv' OR name LIKE '%.xlsx' OR name LIKE '%.xls'
"""


def catalog_files(raw: DataFrame) -> DataFrame:
    """Files the cleaner handles: ``.csv``, ``.xlsx`` and ``.xls``, case-sensitive.

    Zero-byte files and names starting with '_' are kept; an empty listing
    gives an empty result. ``length`` is the listing's own, so no content is read.
    """
    name = file_name(F.col("path"))
    return (raw.select("path", name.alias("name"), extension_of(name).alias("extension"),
                       F.col("length").cast("long").alias("length"))
            .where(F.col("extension").isNotNull()))


def _charset(content: Column) -> Column:
    latin = F.decode(content, LATIN1)
    head2 = F.substring(content, 1, 2)
    return (F.when(F.substring(content, 1, 3) == F.lit(bytes.fromhex("EFBBBF")), F.lit(UTF8_BOM))
            .when((head2 == F.lit(bytes.fromhex("FFFE"))) | (head2 == F.lit(bytes.fromhex("FEFF"))),
                  F.lit(UTF16))
            .when(F.is_valid_utf8(content.cast("string")), F.lit(UTF8))
            .when(latin.rlike("[\\x{80}-\\x{9F}]"), F.lit(CP1252))
            .otherwise(F.lit(LATIN1)))


def with_encoding(files: DataFrame) -> DataFrame:
    """Add ``charset`` and ``has_nul``, decided from each file's bytes alone."""
    files = files.withColumn("charset", _charset(F.col("content")))
    has_nul = F.decode("content", LATIN1).contains("\x00") & (F.col("charset") != F.lit(UTF16))
    return files.withColumn("has_nul", has_nul)


def profile_encodings(raw: DataFrame) -> DataFrame:
    """Charset of every landing CSV file: BOM, then valid UTF-8, then 1252 or Latin-1."""
    csv = _landing_files(raw).where(F.col("extension") == CSV)
    return with_encoding(csv).select("path", "charset", "has_nul")


@pandas_udf(StringType())
def _decode_utf16(content: pd.Series) -> pd.Series:
    # Only UTF-16 files reach Python: other rows arrive as nulls.
    return content.map(lambda b: None if b is None else bytes(b).decode("utf-16", errors="replace"))


def decoded_text(content: Column, charset: Column) -> Column:
    """The file's text with its byte-order mark dropped.

    Malformed UTF-8 becomes U+FFFD instead of failing the job; Windows-1252 is
    read as Latin-1 and its 0x80-0x9F range translated.
    """
    latin = F.decode(content, LATIN1)
    return (F.when(charset == UTF8_BOM,
                   F.make_valid_utf8(F.expr("substring(content, 4)").cast("string")))
            .when(charset == UTF16, _decode_utf16(F.when(charset == UTF16, content)))
            .when(charset == UTF8, F.make_valid_utf8(content.cast("string")))
            .when(charset == CP1252, F.translate(latin, CP1252_BYTES, CP1252_CHARS))
            .otherwise(latin))


def _escaped(d: str) -> str:
    return {"|": "\\|", "\t": "\\t"}.get(d, d)


_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def _unquoted(d: str | None) -> str:
    cls = "\\r\\n" if d is None else _escaped(d) + "\\r\\n"
    return f"[^{cls}]*+(?:\\r(?!\\n)[^{cls}]*+)*+"


def _field(d: str | None) -> str:
    return f"(?:{_QUOTED}{_unquoted(d)}|{_unquoted(d)})"


def _record(d: str | None) -> str:
    if d is None:
        return _field(None)
    return f"{_field(d)}(?:{_escaped(d)}{_field(d)})*+"


def _by_delimiter(delim: Column, build) -> Column:
    expr = F.when(delim.isNull(), build(None))
    for d in DELIMITERS:
        expr = expr.when(delim == d, build(d))
    return expr


def split_records(text: Column, delim: Column) -> Column:
    """Records of a CSV text: quoted fields may hold delimiters and line breaks.

    A record ends at LF or CRLF; lines with no characters are skipped.
    """
    recs = _by_delimiter(delim, lambda d: F.regexp_extract_all(text, F.lit(_record(d)), F.lit(0)))
    return F.filter(recs, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """Field text: a quoted field loses its quotes and a doubled quote is one quote."""
    inner = F.replace(F.regexp_extract(field, '^"([^"]*+(?:""[^"]*+)*+)"', 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, '(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)$', 1)
    return F.when(field.startswith('"') & field.rlike('^' + _QUOTED), F.concat(inner, tail)).otherwise(field)


def split_fields(record: Column, delim: Column) -> Column:
    """Fields of one record, unquoted."""
    def extract(d):
        if d is None:
            return F.array(record)
        # Each match starts at its delimiter, so an empty field never yields an
        # empty match (after which the regex engine would skip a character).
        return F.regexp_extract_all(F.concat(F.lit(d), record),
                                    F.lit(f"{_escaped(d)}({_field(d)})"), F.lit(1))

    return F.transform(_by_delimiter(delim, extract), unquote)


def header_line(text: Column) -> Column:
    """Text before the first CR or LF."""
    return F.regexp_extract(text, "^([^\\r\\n]*)", 1)


def with_delimiter(files: DataFrame) -> DataFrame:
    """Add ``delimiter`` and ``fields`` from the header line, semicolon first.

    Double-quoted spans are removed before looking; files with a NUL byte or
    no bytes get a null delimiter and 0 fields.
    """
    h = F.regexp_replace(header_line(F.col("text")), '"[^"]*"', "")
    delim = F.lit(None).cast("string")
    for d in reversed(DELIMITERS):
        delim = F.when(h.contains(d), F.lit(d)).otherwise(delim)
    unusable = F.col("has_nul") | (F.octet_length("content") == 0)
    files = files.withColumn("delimiter", F.when(~unusable, delim))
    n = F.when(F.col("delimiter").isNull(), F.lit(1)).otherwise(
        F.length(h) - F.length(F.replace(h, F.col("delimiter"), F.lit(""))) + 1)
    return files.withColumn("fields", F.when(unusable, F.lit(0)).otherwise(n).cast("int"))


def _landing_files(raw: DataFrame) -> DataFrame:
    name = file_name(F.col("path"))
    return raw.select("path", "modificationTime", "content", name.alias("name"),
                      extension_of(name).alias("extension"))


def profiled_csv_files(raw: DataFrame) -> DataFrame:
    """Every landing CSV with charset, has_nul, decoded text, delimiter and field count."""
    files = with_encoding(_landing_files(raw).where(F.col("extension") == CSV))
    files = evaluate_once(files, ["path", "modificationTime", "content", "name", "extension", "charset", "has_nul"],
                          text=F.when(~F.col("has_nul"), decoded_text(F.col("content"), F.col("charset"))))
    return with_delimiter(files)


def profile_delimiters(raw: DataFrame) -> DataFrame:
    """Delimiter and header field count of every landing CSV file."""
    return profiled_csv_files(raw).select("path", "delimiter", "fields")


def first_record(text: Column, delim: Column) -> Column:
    """The first record of a CSV text (the header), skipping leading empty lines."""
    return _by_delimiter(delim, lambda d: F.regexp_extract(text, f"^[\\r\\n]*+({_record(d)})", 1))


def _readable(raw: DataFrame) -> DataFrame:
    return profiled_csv_files(raw).where((F.octet_length("content") > 0) & ~F.col("has_nul"))


_KEEP = ["path", "name", "modificationTime", "charset", "delimiter"]


def parsed_csv_files(raw: DataFrame) -> DataFrame:
    """One row per parseable CSV file with its header fields (array of unquoted fields).

    Parseable means non-empty and without a NUL byte. Only the header record
    is cut here; the data records come from :func:`csv_records`.
    """
    files = evaluate_once(_readable(raw), _KEEP, _first=first_record(F.col("text"), F.col("delimiter")))
    header = F.when(F.col("_first") != "", split_fields(F.col("_first"), F.col("delimiter"))) \
        .otherwise(F.array().cast("array<string>"))
    return evaluate_once(files, _KEEP, header=header)


def record_rows(raw: DataFrame) -> DataFrame:
    """One row per parseable CSV file with its header and raw data record texts."""
    files = evaluate_once(_readable(raw), _KEEP, _recs=split_records(F.col("text"), F.col("delimiter")))
    header = F.when(F.size("_recs") > 0, split_fields(F.element_at("_recs", 1), F.col("delimiter"))) \
        .otherwise(F.array().cast("array<string>"))
    records = F.when(F.size("_recs") > 1, F.slice("_recs", 2, F.size("_recs") - 1)) \
        .otherwise(F.array().cast("array<string>"))
    return evaluate_once(files, _KEEP, header=header, records=records)


def fit_to_header(fields: Column, header: Column) -> Column:
    """Drop fields beyond the header; missing trailing fields become null.

    Written without a lambda so that the optimizer never copies an expensive
    ``fields`` expression into a per-element function.
    """
    n = F.size(header)
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(n - F.size(fields), F.lit(0)))
    return F.concat(F.slice(fields, 1, n), pad)


def csv_records(files: DataFrame, keep_header: bool = False) -> DataFrame:
    """Data records of :func:`record_rows`: path, line (from 1), fields aligned with the header."""
    # The outer form keeps Spark from inferring a size(records) > 0 filter and
    # pushing it below the parse, which would run the whole parse twice.
    rec = files.select("path", "header", "delimiter", F.posexplode_outer("records").alias("pos", "record"))
    rec = evaluate_once(rec.where(F.col("pos").isNotNull()), ["path", "header", "pos"],
                        _f=split_fields(F.col("record"), F.col("delimiter")))
    return rec.select("path", (F.col("pos") + 1).cast("long").alias("line"),
                      fit_to_header(F.col("_f"), F.col("header")).alias("fields"),
                      *(["header"] if keep_header else []))


def read_csv_cells(raw: DataFrame) -> DataFrame:
    """Every readable landing CSV as cells: path, line, position, column_name, value.

    Values are the raw field text, unstripped; a missing trailing field is null.
    """
    rec = csv_records(record_rows(raw), keep_header=True)
    return rec.select("path", "line", F.posexplode("header").alias("p", "column_name"), "fields").select(
        "path", "line", (F.col("p") + 1).cast("int").alias("position"), "column_name",
        F.col("fields")[F.col("p")].alias("value"))
