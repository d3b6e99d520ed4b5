"""Files that share a name, header names that collide, and totals that go on after a restart."""

import os

from pyspark.sql import functions as F

from ballotflow.functions.text import dedupe_names
from ballotflow.jobs import presidential_jobs
from ballotflow.operators.keys import assign_ids, span_bucket
from ballotflow.plans import folder
from ballotflow.sources.folder import list_files, read_files
from ballotflow.streaming import jobs as streams

LISTING = "path string, modificationTime timestamp, length long, content binary"


def landing(spark, files):
    """A listing of invented result files, given as path and text."""
    rows = [(path, None, len(text.encode()), text.encode()) for path, text in files]
    return spark.createDataFrame(rows, LISTING)


def written(spark, out):
    """Lines per source key below a folder of cleaned files."""
    return {r.file_key: sorted(r.lines) for r in spark.read.text(out).groupBy("file_key").agg(F.collect_list("value").alias("lines")).collect()}


FILES = [("file:/in/a/result.csv", "Bureaux;Inscrits\n1 - A;10\n2 - B;20\n"), ("file:/in/b/result.csv", "Bureaux;Votants\n1 - C;7\n")]


def test_files_of_one_name_stay_apart_and_a_stopped_run_goes_on(spark, scratch):
    out = os.path.join(scratch, "clean")
    folder.clean_folder(landing(spark, FILES[:1]), out)
    before = {f: os.stat(f).st_mtime_ns for f in map(lambda f: f.removeprefix("file://"), spark.read.text(out).inputFiles())}
    status = folder.clean_folder(landing(spark, FILES), out, resume=True).collect()
    assert [r.out_name for r in status] == ["result_clean.csv"] * 2
    assert sorted(len(lines) for lines in written(spark, out).values()) == [2, 3]
    assert sum(r.rows_written + 1 for r in status) == 5
    assert all(os.stat(f).st_mtime_ns == t for f, t in before.items())


def test_stream_keeps_files_of_one_name_and_withdraws_clashes(spark, scratch):
    write = streams.clean_batch_writer(spark, scratch)
    apart = F.lit(False).alias("clash")
    write(landing(spark, FILES[:1]).select("*", apart), 0)
    write(landing(spark, FILES[1:]).select("*", apart), 1)
    assert streams.cleaned_lines(spark, scratch).count() == 5
    book = landing(spark, [("file:/in/b/result.xlsx", "not a workbook")])
    again = spark.createDataFrame([(FILES[1][0], None, None, None)], LISTING)
    write(book.union(again).withColumn("clash", F.lit(True)), 2)
    assert {r.path for r in streams.cleaned_lines(spark, scratch).collect()} == {FILES[0][0]}


def test_header_names_are_unique(spark):
    headers = [["total", "total_2", "total"], ["total", "total", "total"], ["a", None, "a", None, "a_2", "a_3"]]
    got = spark.createDataFrame([(h,) for h in headers], "names array<string>").select(dedupe_names(F.col("names"))).collect()
    assert [r[0] for r in got] == [["total", "total_2", "total_3"], ["total", "total_2", "total_3"], ["a", None, "a_4", None, "a_2", "a_3"]]


def test_ids_over_many_small_files(spark):
    rows = spark.range(3000).select((F.col("id") * 7 % 3000).alias("entry"), F.lit(1).alias("line"))
    rows = rows.union(rows.withColumn("line", F.lit(2)))
    got = assign_ids(rows, ["entry", "line"], [F.col("entry"), span_bucket("line")]).collect()
    assert all(r.id == 2 * r.entry + r.line for r in got) and len(got) == 6000


def test_distinct_stations_are_close_in_every_group(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    p = presidential_jobs.presidential(spark, tables)
    exact = p.tagged().select("source_file", p.layout.field_value("circonscription", "string").alias("c"), p.layout.station().alias("s"))
    want = {(r.source_file, r.c): r.n for r in exact.groupBy("source_file", "c").agg(F.count_distinct("s").alias("n")).collect()}
    got = presidential_jobs.approx_distinct_stations(spark, tables).collect()
    assert len(got) == len(want)
    assert all(abs(r.estimate - want[r.source_file, r.circonscription]) <= 0.05 * want[r.source_file, r.circonscription] for r in got)


def test_live_totals_go_on_after_a_restart(spark, small, scratch):
    out, tables = os.path.join(scratch, "totals"), os.path.join(scratch, "tables")
    for name in ("file_manifest", "candidate_roster", "alias_overrides", "party_taxonomy"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    first, second = spark.read.parquet(f"{small}/presidential_returns.parquet").randomSplit([1.0, 1.0], seed=3)
    first.write.parquet(f"{tables}/presidential_returns.parquet")
    streams.live_vote_totals_to(spark, tables, out)
    second.union(first.limit(5)).write.mode("append").parquet(f"{tables}/presidential_returns.parquet")
    got = streams.live_vote_totals_to(spark, tables, out)
    want = presidential_jobs.candidate_vote_totals(spark, small)
    assert {(r.annee, r.num_tour, r.candidat_id): r.votes for r in got.collect()} == {
        (r.annee, r.num_tour, r.candidat_id): r.votes for r in want.collect()}


def test_a_folder_on_disk_is_cleaned(spark, scratch):
    """Two invented result files of one name, in two folders."""
    source, out = os.path.join(scratch, "landing"), os.path.join(scratch, "from-disk")
    for path, text in FILES:
        target = os.path.join(source, path.removeprefix("file:/in/"))
        os.makedirs(os.path.dirname(target))
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    listing = read_files(list_files(spark, source), source, "file:/landing/")
    assert listing.columns == ["path", "modificationTime", "length", "content"]
    assert {r.status for r in folder.clean_folder(listing, out).collect()} == {"ok"}
    assert sorted(len(lines) for lines in written(spark, out).values()) == [2, 3]
