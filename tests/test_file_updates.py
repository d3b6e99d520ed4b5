"""Landing a real folder bit by bit, and replacing the facts of single files."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

import pytest
from ballotflow.sources.folder import land_new_files

NAMES = ["a.csv", "_b é %20.csv", ".c", "sub/x/_d.CSV", "sub/x/empty.txt", "sub/a.csv", "100% sûr/e f.csv"]


def write(folder: str, name: str, content: bytes) -> None:
    target = os.path.join(folder, name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as f:
        f.write(content)


def landed(spark, table: str) -> dict:
    return {r.path: (r.length, hashlib.sha256(r.content).digest(), r.modificationTime) for r in spark.read.parquet(table).collect()}


def test_every_file_lands_once(spark, scratch):
    source, table = os.path.join(scratch, "in é%41"), os.path.join(scratch, "table")
    os.makedirs(source)
    assert land_new_files(spark, source, table, "file:/in/") == 0
    contents = {n: b"" if "empty" in n else os.urandom(50) for n in NAMES}
    for name in NAMES[:4]:
        write(source, name, contents[name])
    assert land_new_files(spark, source, table, "file:/in/") == 4
    first = landed(spark, table)
    for name in NAMES[4:]:
        write(source, name, contents[name])
    write(source, NAMES[0], b"changed after it was landed")
    assert land_new_files(spark, source, table, "file:/in/") == 3
    assert land_new_files(spark, source, table, "file:/in/") == 0
    second = landed(spark, table)
    assert {p: (n, sha) for p, (n, sha, _) in second.items()} == {
        "file:/in/" + n: (len(c), hashlib.sha256(c).digest()) for n, c in contents.items()}
    assert {p: second[p] for p in first} == first
    assert spark.read.parquet(table).columns == ["path", "modificationTime", "length", "content"]


HEADER = "Bureaux;Inscrits;Votants;Enveloppes;Nuls;Exprimés;Procurations;LISTE A;LISTE B\n"


@pytest.fixture
def delivery(spark):
    """Two invented result files of one election, their manifest and two known slates."""
    manifest = spark.createDataFrame(
        [(1, "municipal", 2030, 1, "C1/a.csv", ["liste_a", "liste_b"]), (2, "municipal", 2030, 1, "C2/b.csv", ["liste_b"])],
        "entry_id long, election string, year int, round int, file_name string, allow_list array<string>")
    slates = spark.createDataFrame([("LISTE_A", 7, "Un", "A"), ("LISTE_B", 8, "Deux", "B")],
                                   "key string, candidat_id long, nom string, prenom string")

    def raw(day: int, **lines: str):
        rows = [(f"file:/landing/elections/{'C1/a' if n == 'a' else 'C2/b'}.csv", datetime(2030, 1, day), (HEADER + x).encode())
                for n, x in lines.items()]
        return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows],
                                     "path string, modificationTime timestamp, length long, content binary")

    return manifest, slates, raw
