"""Streams fed in several batches, with a restart, give the batch results."""

import os
from collections import Counter

from ballotflow.jobs import municipal_jobs
from ballotflow.streaming import jobs as streams


def test_municipal_stream_in_batches_with_restart(spark, small, scratch):
    arriving = os.path.join(scratch, "arriving", "raw_files.parquet")
    raw = spark.read.parquet(f"{small}/raw_files.parquet")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    out = os.path.join(scratch, "out")
    manifest = spark.read.parquet(f"{small}/file_manifest.parquet")
    resolved = municipal_jobs.resolved_keys(spark, small)
    checkpoint = os.path.join(out, "checkpoint")

    def run():
        stream = streams.stream_table(spark, os.path.dirname(arriving), "raw_files", files_per_batch=1)
        writer = streams.municipal_batch_writer(spark, manifest, resolved, out)
        q = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()
        q.awaitTermination()

    parts[0].write.mode("append").parquet(arriving)
    run()
    parts[1].write.mode("append").parquet(arriving)
    parts[0].write.mode("append").parquet(arriving)  # the same files arriving twice
    run()
    parts[2].write.mode("append").parquet(arriving)
    run()
    got = spark.read.parquet(os.path.join(out, "facts")).drop("batch")
    ids = [r.id for r in got.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    batch = municipal_jobs.municipal_results(spark, small).drop("id")
    assert Counter(map(tuple, got.drop("id").collect())) == Counter(map(tuple, batch.collect()))


def test_stems_share_state_in_groups_of_bounded_number(spark, scratch):
    """More stems than groups: each file comes once, and earlier files of a clashing stem come again."""
    def deliver(extension: str, stems: range) -> None:
        names = [(f"file:/landing/{i % 7}/f{i}.{extension}", bytes(1)) for i in stems]
        spark.createDataFrame(names, "path string, content binary").selectExpr(
            "path", "timestamp_seconds(0) AS modificationTime", "1L AS length", "content").write.mode("append").parquet(f"{scratch}/raw_files.parquet")
        stream = streams.arrivals(streams.stream_table(spark, scratch, "raw_files")).writeStream
        stream.foreachBatch(lambda batch, i: batch.write.mode("append").parquet(f"{scratch}/out")).option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    deliver("csv", range(3000))
    deliver("xlsx", range(2990, 3010))
    got = Counter((r.path.rsplit("/f", 1)[1], r.content is None, r.clash) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = [(f"{i}.csv", False, False) for i in range(3000)] + [(f"{i}.xlsx", False, i < 3000) for i in range(2990, 3010)]
    assert got == Counter(want + [(f"{i}.csv", True, True) for i in range(2990, 3000)])
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    assert 0 < state.count() <= streams.STEM_GROUPS
