"""The .xlsx reader on workbooks built in the test."""

import datetime
import io
import zipfile

import pandas as pd

from ballotflow.sources import workbooks
from ballotflow.sources.workbooks import read_workbooks, unreadable_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(rows: str, shared: list[str]) -> bytes:
    """A minimal workbook: one sheet, shared strings, as a spreadsheet program writes it."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_cells_header_and_unreadable(spark):
    book = _xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                 '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.0</v></c><c r="C2" t="inlineStr">'
                 '<is><t>x</t></is></c></row><row r="4"><c r="D4"><v>45000</v></c></row>',
                 ["Bureaux", "Liste", "00001 - ECOLE"])
    rows = [("file:/l/a.xlsx", datetime.datetime(2020, 1, 1), len(book), bytearray(book)),
            ("file:/l/bad.xlsx", datetime.datetime(2020, 1, 1), 3, bytearray(b"PK\x03"))]
    raw = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    got = sorted(tuple(r)[1:] for r in read_workbooks(raw).collect())
    assert got == [(1, 1, "Bureaux", "00001 - ECOLE"), (1, 2, None, "12.0"), (1, 3, "Liste", "x"),
                   (3, 4, None, "45000")]
    assert [r.path for r in unreadable_workbooks(raw).collect()] == ["file:/l/bad.xlsx"]


def test_rows_of_many_workbooks_come_in_pieces():
    book = _xlsx("".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="CV{r}"><v>1</v></c></row>' for r in range(1, 302)), [])
    batch = pd.DataFrame({"path": [f"{i}.xlsx" for i in range(12)], "content": [book] * 12})
    pieces = list(workbooks._read_batches(iter([batch])))
    rows = pd.concat(pieces)
    assert list(zip(rows["path"], rows["row"])) == [(f"{i}.xlsx", r) for i in range(12) for r in range(1, 301)]
    assert max(map(len, pieces)) <= 1000  # of 3600 rows with 200 cells each, headers included
