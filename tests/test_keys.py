"""Gapless ids under any partitioning, and key checks."""

from pyspark.sql import functions as F

from ballotflow.operators.keys import assign_ids, foreign_key_violations, primary_key_violations, span_bucket


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 5000).alias("line"))
    order, buckets = ["g", "line"], [F.col("g"), span_bucket("line", 64)]
    a = {(r.g, r.line): r.id for r in assign_ids(df.repartition(1), order, buckets).collect()}
    b = {(r.g, r.line): r.id for r in assign_ids(df.repartition(16), order, buckets).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    expected = {k: i for i, k in enumerate(sorted(a), start=1)}
    assert a == expected


def test_ids_can_start_after_an_existing_table(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "o long")
    got = sorted((r.o, r.id) for r in assign_ids(df, ["o"], [span_bucket("o")], start=11).collect())
    assert got == [(1, 11), (2, 12), (3, 13)]


def test_key_violations(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    child = spark.createDataFrame([(1, 1), (2, None), (3, 9)], "id long, pid long")
    bad = {(r.id, r.occurrences) for r in primary_key_violations(parent, ["id"]).collect()}
    assert bad == {(2, 2), (None, 1)}
    assert [r.id for r in foreign_key_violations(child, "pid", parent, "id").collect()] == [3]
