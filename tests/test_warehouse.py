"""Folder cleaning output and the staged warehouse refresh."""

import hashlib
import os

import pytest
from ballotflow.plans import folder


def test_tasks_put_cleaned_files_in_their_place(spark, scratch):
    out = os.path.join(scratch, "files")
    name = "a=b 100% [é].csv"  # made-up name with characters that stand escaped in folder names
    lines = spark.createDataFrame([(name, "k1", 1, "x"), (name, "k1", 0, "head"), ("b.csv", "k2", 0, "")],
                                  "out_name string, file_key string, seq long, text string")
    for _ in range(2):
        folder.write_clean_files(lines, out)
        assert [f for _, _, files in os.walk(out) for f in files if not f.endswith(".crc")] == ["part-0.txt"] * 2
        assert sorted((r.out_name, r.file_key, r.value) for r in spark.read.text(out, wholetext=True).collect()) == [
            (name, "k1", "head\nx\n"), ("b.csv", "k2", "\n")]
