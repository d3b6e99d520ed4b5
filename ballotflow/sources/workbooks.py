"""Reader for ``.xlsx`` workbooks held in a binary-file listing.

Spark has no Excel source, so each workbook is unzipped and its first sheet
parsed by a small standard-library helper inside ``mapInPandas``: the files
are spread over tasks by Spark, and each task handles whole workbooks of its
partition. The helper emits one row per sheet row; everything after that
(header matching, cleaning, numbering) is plain DataFrame work.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Executors unpickle this module's Python helpers by value, so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHEET_ROWS_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("row", LongType()),
    StructField("header", ArrayType(StringType())),
    StructField("values", ArrayType(StringType())),
    StructField("error", StringType()),
])

COLUMNS = SHEET_ROWS_SCHEMA.names

# Cells, headers included, that a task holds before it hands them on.
PIECE_CELLS = 200_000


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(_MAIN + "t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = next(wb.iter(_MAIN + "sheet"))
        rid = sheet.get(_REL + "id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(_PKG_REL + "Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                if target.startswith("/"):
                    return target.lstrip("/")
                return "xl/" + target
    except (KeyError, StopIteration):
        pass
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, {column number: text}) for each row of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(_MAIN + "si")]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    last_row = 0
    for row in sheet.iter(_MAIN + "row"):
        r = int(row.get("r")) if row.get("r") else last_row + 1
        last_row = r
        cells: dict[int, str] = {}
        last_col = 0
        for c in row.iter(_MAIN + "c"):
            ref = c.get("r")
            col = _column_number(re.sub(r"[0-9]", "", ref)) if ref else last_col + 1
            last_col = col
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find(_MAIN + "is")
                value = _text_of(node) if node is not None else None
            else:
                v = c.find(_MAIN + "v")
                value = v.text if v is not None else None
                if value is not None and kind == "s":
                    value = shared[int(value)]
            if value is not None:
                cells[col] = value
        if cells:
            rows.append((r, cells))
    return rows


def _dense(cells: dict[int, str]) -> list[str | None]:
    return [cells.get(i) for i in range(1, max(cells) + 1)] if cells else []


def _rows_of(path: str, content: bytes) -> Iterator[tuple]:
    """The output rows of one workbook."""
    try:
        rows = sheet_rows(content)
    except Exception as exc:  # any unreadable workbook becomes a status row
        yield path, None, None, None, f"{type(exc).__name__}: {exc}"[:500]
        return
    header = next((_dense(c) for r, c in rows if r == 1), [])
    for r, cells in rows:
        if r >= 2:
            yield path, r - 1, header, _dense(cells), None
    if not any(r >= 2 for r, _ in rows):
        yield path, 0, header, None, None


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of all workbooks, handed on in pieces: a batch may hold thousands of files, whose cells don't fit in memory together."""
    for batch in batches:
        out, cells = [], 0
        for path, content in zip(batch["path"], batch["content"]):
            for row in _rows_of(path, bytes(content)):
                out.append(row)
                cells += 1 + len(row[2] or ()) + len(row[3] or ())
                if cells >= PIECE_CELLS:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out, cells = [], 0
        yield pd.DataFrame(out, columns=COLUMNS)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Sheet rows of each workbook in ``files`` (``path``, ``content``).

    One row per first-sheet row below the header (``row`` = sheet row - 1,
    ``values`` dense by column, null where a cell is absent), every row
    carrying the header row's values. A workbook without data rows gives one
    row with ``row`` 0 and null ``values``; an unreadable one gives one row with
    ``error`` set.
    """
    return files.select("path", "content").mapInPandas(_read_batches, SHEET_ROWS_SCHEMA)


def xlsx_files(raw: DataFrame) -> DataFrame:
    """Landing files whose name ends with ``.xlsx`` (case-sensitive)."""
    from ballotflow.sources.landing import extension_of, file_name

    return raw.where(extension_of(file_name(F.col("path"))) == "xlsx")


def read_workbooks(raw: DataFrame) -> DataFrame:
    """Cells of the first sheet of every landing ``.xlsx``: path, row, position, column_name, value."""
    rows = workbook_rows(xlsx_files(raw))
    rows = rows.where(F.col("error").isNull() & F.col("values").isNotNull())
    cells = rows.select("path", "row", "header", F.posexplode("values").alias("p", "value"))
    return cells.where(F.col("value").isNotNull()).select(
        "path", "row", (F.col("p") + 1).cast("int").alias("position"),
        F.try_element_at("header", F.col("p") + 1).alias("column_name"), "value")


def unreadable_workbooks(raw: DataFrame) -> DataFrame:
    """Workbooks that could not be opened or parsed, with the error text."""
    rows = workbook_rows(xlsx_files(raw))
    return rows.where(F.col("error").isNotNull()).select("path", "error")
