"""Landing reader: charset and delimiter profiles and CSV records from raw bytes."""

import datetime
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ballotflow.jobs import landing_jobs
from ballotflow.plans.landing import kept_records, parse_csv
from ballotflow.sources import landing as src
from by_hand import TOKENS, WS, charset, decode, delimiter, number, parse_folder, records

RAW_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
WHEN = datetime.datetime(2020, 3, 20)

# Invented files for the test: each exercises one charset or dialect rule.
FILES = {
    "bom.csv": "\ufeffSite;A, B\r\n\"x;y\";1\r\n".encode("utf-8"),
    "utf16.csv": "Site,Nom\né,\"q\"\"q\"\n".encode("utf-16"),
    "latin1.csv": "Site|Nom\nSaint-Léon|2\n".encode("latin-1"),
    "cp1252.csv": "Site\tNom\nœuvre €\t1\n".encode("cp1252"),
    "multiline.csv": 'a;b\n"line\nbreak";2\n\n;;\n3'.encode("utf-8"),
    "one.csv": "commune\nÉpinal\n".encode("utf-8"),
    "empty.csv": b"",
    "nul.csv": b"a;b\n1\x00;2\n",
    "notes.txt": b"ignored",
    "UPPER.CSV": b"a;b\n",
    "book.xls": b"\xd0\xcf\x11\xe0",
}


def raw_frame(spark, files=FILES):
    rows = [(f"file:/landing/elections/divers/{n}", WHEN, len(c), bytearray(c)) for n, c in files.items()]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_catalog_is_case_sensitive_and_keeps_empty_files(spark):
    got = {r.name: (r.extension, r.length) for r in src.catalog_files(raw_frame(spark)).collect()}
    assert "notes.txt" not in got and "UPPER.CSV" not in got
    assert got["empty.csv"] == ("csv", 0) and got["book.xls"] == ("xls", 4)


def test_profiles_follow_the_byte_rules(spark):
    raw = raw_frame(spark)
    enc = {r.path.rsplit("/", 1)[1]: (r.charset, r.has_nul) for r in src.profile_encodings(raw).collect()}
    dl = {r.path.rsplit("/", 1)[1]: (r.delimiter, r.fields) for r in src.profile_delimiters(raw).collect()}
    for name, content in FILES.items():
        if not name.endswith(".csv"):
            continue
        cs = charset(content)
        nul = b"\x00" in content and cs != "UTF-16"
        assert enc[name] == (cs, nul), name
        expected = (None, 0) if nul or not content else delimiter(decode(content, cs))
        assert dl[name] == expected, name
    assert dl["bom.csv"] == (";", 2)


def test_records_match_a_character_reader(spark):
    land = parse_csv(raw_frame(spark))
    got = {(r.path.rsplit("/", 1)[1], r.line): list(r.fields) for r in land.records.collect()}
    for name, content in FILES.items():
        if not name.endswith(".csv") or not content or b"\x00" in content:
            continue
        text = decode(content, charset(content))
        recs = records(text, delimiter(text)[0])
        header = recs[0]
        for line, rec in enumerate(recs[1:], 1):
            assert got[(name, line)] == [rec[k] if k < len(rec) else None for k in range(len(header))], name
    assert got[("multiline.csv", 1)] == ["line\nbreak", "2"]
    assert got[("utf16.csv", 1)] == ["é", 'q"q']


def test_empty_and_repeated_lines(spark):
    files = {"d.csv": "a;b\n1; x\n1;x\n;;\n NA ;\n2;y".encode("utf-8")}
    kept = kept_records(parse_csv(raw_frame(spark, files)).records).collect()
    assert sorted((r.line, r.copies, tuple(r.values)) for r in kept) == [(1, 2, ("1", "x")), (5, 1, ("2", "y"))]


def test_whole_folder_matches_hand_parser(spark, small):
    raw = spark.read.parquet(f"{small}/raw_files.parquet")
    ref = parse_folder(small)
    cells = src.read_csv_cells(raw)
    mine = {(r.path, r.line, r.position): r.value for r in cells.collect()}
    expected = {}
    for p, (_, _, _, _, header, data) in ref.items():
        if header is None:
            continue
        for line, vals in data:
            for pos, v in enumerate(vals, 1):
                expected[(p, line, pos)] = v
    assert mine == expected
    assert cells.where(F.col("value").isNull()).count() == sum(v is None for v in expected.values())


def test_inferred_column_types(spark, small):
    want = []
    for path, (_, _, _, _, header, rows) in parse_folder(small).items():
        for i, name in enumerate(header or []):
            values = [v.strip(WS) for _, fields in rows if (v := fields[i]) is not None and v.strip(WS) not in TOKENS]
            kind = ("double" if not values else "bigint" if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in values)
                    else "double" if all(number(v) is not None for v in values) else "string")
            want.append((path, i + 1, name, kind, len(values)))
    assert sorted(map(tuple, landing_jobs.read_csv_typed(spark, small).collect())) == sorted(want)


def test_header_signatures(spark, small):
    paths = defaultdict(list)
    for path, (cs, _, d, _, header, _) in parse_folder(small).items():
        if header is not None:
            names = [h.strip(WS).lower() for h in header]
            names = [n if names[:i].count(n) == 0 else f"{n}_{names[:i].count(n) + 1}" for i, n in enumerate(names)]
            paths[cs, d, tuple(names)].append(path)
    got = {(r.charset, r.delimiter, tuple(r.header)): (r.files, r.first_path) for r in landing_jobs.header_signatures(spark, small).collect()}
    assert got == {key: (len(found), min(found)) for key, found in paths.items()}
