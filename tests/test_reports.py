"""Key, null-profile and coverage reports against plain-Python versions."""

from collections import defaultdict

import duckdb

from ballotflow.jobs import presidential_jobs
from by_hand import WS, nn, table


def _strip(v):
    return None if v is None else v.replace("\ufffd", "").strip(WS)


def _presidential(small):
    rows = table(small, "presidential_returns")
    described = duckdb.sql(f"describe select * from '{small}/presidential_returns.parquet'").fetchall()
    manifest = {m["file_name"]: m for m in table(small, "file_manifest") if m["election"] == "presidential"}
    return rows, [x[0] for x in described], {x[0] for x in described if x[1] == "VARCHAR"}, manifest


def test_primary_key_report(spark, small):
    rows, columns, _, manifest = _presidential(small)
    groups = defaultdict(list)
    for r in rows:
        e = manifest.get(r["source_file"])
        if e is None:
            continue
        station_col = list(e["columns"])[list(e["header"]).index(e["station_column"])]
        station = _strip(nn(r.get(station_col)))
        version = tuple(station if c == station_col else nn(r.get(c))
                        for c in columns if c not in ("line_no", "source_file"))
        groups[(r["source_file"], station)].append(version)
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if k[1] is None or len(v) > 1}
    got = {(r.source_file, r.station): (r.occurrences, r.versions)
           for r in presidential_jobs.check_primary_key(spark, small).collect()}
    assert got == want


def test_null_profile(spark, small):
    rows, _, text, manifest = _presidential(small)
    count, nulls = defaultdict(int), defaultdict(int)
    for r in rows:
        e = manifest.get(r["source_file"])
        if e is None:
            continue
        count[r["source_file"]] += 1
        for h, c in zip(e["header"], e["columns"]):
            v = nn(r.get(c))
            if v is None or (c in text and v.strip(WS) == ""):
                nulls[(r["source_file"], h)] += 1
    want = {(f, h): (count[f], nulls.get((f, h), 0)) for f, e in manifest.items() if f in count for h in e["header"]}
    got = {(r.source_file, r.column_name): (r.rows, r.nulls)
           for r in presidential_jobs.column_null_profile(spark, small).collect()}
    assert got == want
