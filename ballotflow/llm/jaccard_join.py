"""Groups of documents whose sets of five-word shingles overlap by at least three quarters.

Two such sets share one of the first quarter of their shingles in any common order,
so documents meet in lists kept per shingle of that prefix. Rare shingles come first, which
keeps the lists short. Work is saved by relations between sets:

* equal sets are joined once;
* lists fall into blocks of similar size, and each block is compared with its first set only.
  Sets close to that leader share its group without being compared with each other;
* a leader's distances bound those of its followers (the Jaccard distance obeys the triangle
  inequality), so followers of different leaders are compared only where the bound allows a link;
* every set has a short sketch that bounds from below how much two sets differ. Texts are read
  again only for pairs that the bound lets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.jobs.common import scratch_dir
from ballotflow.llm.words import BYTE_VALUE, hash_spans, mix, slices
from ballotflow.operators.lineage import cut_lineage

SHINGLE_WORDS = 5
COUNTERS = 1 << 18
SKETCH_BITS = 1024
BLOCK_SETS = 2000
PAIRS_AT_ONCE = 100_000
SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LETTER_VALUE = np.where(SEPARATOR, 0, BYTE_VALUE[[i + 32 if 65 <= i <= 90 else i for i in range(256)]]).astype(np.uint64)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large intermediate table to the shared folder, compressed, and read it back.

    Spark deletes the shuffle files of finished steps once the driver has collected
    its garbage. Asking for that here keeps the disk from holding all steps at once.
    The write itself may still be in use then, so its own files go at the next call:
    steps that shuffle texts save their small list of pairs first.
    """
    spark = df.sparkSession
    target = scratch_dir(spark, purpose)
    df.write.parquet(target, compression="zstd")
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(target)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and where each text's begin."""
    encoded = [t.encode() for t in texts]
    codes = np.frombuffer(b"".join([b" " + t for t in encoded]) + b" ", np.uint8)
    begins = np.cumsum([0] + [len(t) + 1 for t in encoded])
    apart = SEPARATOR[codes]
    starts = np.flatnonzero(apart[:-1] & ~apart[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    words = hash_spans(codes[starts[0]:], starts - starts[0], LETTER_VALUE)
    first = np.searchsorted(starts, begins)
    n_words = np.diff(first)
    doc = np.repeat(np.arange(len(texts)), n_words)
    left = first[1:][doc] - np.arange(len(words))  # words from here to the text's end
    whole = np.minimum(n_words, SHINGLE_WORDS)[doc]
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    value = whole.astype(np.uint64)
    for place in range(SHINGLE_WORDS):
        value = mix(value + np.where(place < whole, padded[place:place + len(words)], np.uint64(0)) * np.uint64(2 * place + 3))
    keep = left >= whole
    value, doc = value[keep], doc[keep]
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    fresh = np.append(True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]))
    return value[fresh], np.searchsorted(doc[fresh], np.arange(len(texts) + 1))


def parities(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per set ``SKETCH_BITS`` bits: whether an odd number of its shingles fall on each.

    Two sketches differ in no more bits than there are shingles in one of the sets alone.
    """
    cell = np.repeat(np.arange(len(at) - 1), np.diff(at)) * SKETCH_BITS + (value % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = (np.bincount(cell, minlength=(len(at) - 1) * SKETCH_BITS) & 1).astype(bool)
    return np.packbits(odd).view(np.int64).reshape(len(at) - 1, SKETCH_BITS // 64)


def commonness(docs: DataFrame) -> np.ndarray:
    """How often shingles occur over all documents, as a level for each of ``COUNTERS`` hash values.

    The levels only order shingles, so collisions can't change a result.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                total += np.bincount((shingle_sets(part)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"counter": at, "n": total[at]})

    found = docs.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[found["counter"]] = np.minimum(8 * np.log2(found["n"]), 255)
    return levels


def prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit checksum of its set, its sketch and the rarest quarter of its shingles."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in slices(batch["text"].tolist()):
                value, at = shingle_sets(part)
                level = levels[(value % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                # Signed for Spark; the level leads, the rest of the hash breaks ties.
                key = ((level << np.uint64(55)) | (value >> np.uint64(9))).astype(np.int64)
                totals = [np.append(np.uint64(0), np.cumsum(x))[at] for x in (value, mix(value))]
                sums = [(t[1:] - t[:-1]).astype(np.int64).tolist() for t in totals]
                for a, b, sum_a, sum_b, sketch in zip(at, at[1:], *sums, parities(value, at), strict=False):
                    n = int(b - a)
                    kept = n - -(-3 * n // 4) + 1 if n else 0
                    part_keys = np.sort(key[a:b])[:kept]
                    rows.append((n, sum_a, sum_b, sketch, part_keys))
            yield pd.DataFrame(rows, columns=["n_shingles", "sum_a", "sum_b", "sketch", "prefix"]).assign(doc_id=batch["doc_id"].to_numpy())

    return docs.mapInPandas(read, "n_shingles long, sum_a long, sum_b long, sketch array<long>, prefix array<long>, doc_id long")


def not_too_far(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, slack) whose distance may be at most 0.25 + slack, judged by their sketches."""
    of_a, of_b = (sketches.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    differing = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (total, x) -> total + x)")
    return (pairs.join(of_a, "a").join(of_b, "b").withColumn("differing", differing)
            .filter("2 * differing <= (0.25D + slack + 1e-9D) * (n_a + n_b + differing)").select("a", "b", "slack"))


def compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Exact Jaccard distance of each pair: (a, b, distance, linked)."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [t for pair in zip(batch["text_a"], batch["text_b"], strict=True) for t in pair]
            common, total = [], []
            for part in even_slices(both):
                value, at = shingle_sets(part)
                pair = np.repeat(np.arange(len(part)) // 2, np.diff(at))
                order = np.lexsort((value, pair))
                same = (value[order][1:] == value[order][:-1]) & (pair[order][1:] == pair[order][:-1])
                common.append(np.bincount(pair[order][1:][same], minlength=len(part) // 2))
                total.append(np.bincount(pair, minlength=len(part) // 2))
            shared = np.concatenate(common) if common else np.empty(0, np.int64)
            union = (np.concatenate(total) if total else shared) - shared
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "distance": 1 - shared / np.maximum(union, 1),
                                "linked": 100 * shared >= 75 * np.maximum(union, 1)})

    texts = docs.select(F.col("doc_id").alias("id"), "text")
    joined = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
              .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInPandas(measure, "a long, b long, distance double, linked boolean")


def even_slices(texts: list[str]) -> Iterator[list[str]]:
    """Like ``slices``, for texts that belong together two by two."""
    joined = [a + b for a, b in zip(texts[::2], texts[1::2], strict=True)]
    done = 0
    for part in slices(joined):
        yield texts[2 * done:2 * (done + len(part))]
        done += len(part)


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each vertex of ``edges`` (a, b) can reach: (id, component).

    Every round takes the smallest label among neighbours and then that label's own label,
    so labels travel twice as far each time.
    """
    both = cut_lineage(edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                                      F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("e"))
                       .select("e.*").distinct())
    labels = cut_lineage(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = (both.join(labels.withColumnsRenamed({"id": "other", "component": "seen"}), "other")
                .groupBy("id").agg(F.min("seen").alias("seen")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "seen").alias("component"))
        jumped = lower.join(labels.select(F.col("id").alias("component"), F.col("component").alias("beyond")), "component", "left")
        new = cut_lineage(jumped.select("id", "before", F.least("component", F.coalesce("beyond", "component")).alias("component")))
        labels = new.select("id", "component")
        if new.filter("component <> before").isEmpty():
            return labels


def leader_pairs(lists: DataFrame, sketches: DataFrame) -> DataFrame:
    """Every set with the first set of each of its blocks, where they may link: (a, b, slack), ``b`` the leader."""
    block = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(4 / 3)))
    leader = F.min("id").over(Window.partitionBy("token", "block"))
    pairs = (lists.withColumn("block", block).withColumn("leader", leader).filter("id <> leader")
             .select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    return saved(not_too_far(pairs.withColumn("slack", F.lit(0.0)), sketches), "leader-candidates")


def follower_pairs(near: DataFrame, members: DataFrame) -> DataFrame:
    """Sets of different leaders that may link: (a, b). ``near`` holds pairs of leaders as (a, b, distance).

    ``members`` holds every set (id, n, leader, away, sketch). The larger of two groups stays at home in blocks of
    about ``BLOCK_SETS`` sets, and the sets of the smaller one visit each block. Rows moved thus grow with
    the groups and not with their product; only pairs that all bounds let through become rows.
    """
    sizes = members.groupBy("leader").agg(F.count("*").alias("size"))
    of_a, of_b = (sizes.select(F.col("leader").alias(x), F.struct("size", "leader").alias(f"group_{x}")) for x in "ab")
    visits = (near.join(of_a, "a").join(of_b, "b")
              .select(F.greatest("group_a", "group_b").alias("home"), F.least("group_a", "group_b").alias("guest"), "distance"))
    visits = cut_lineage(visits.select(F.col("home.leader").alias("home"), F.col("home.size").alias("size"),
                                       F.col("guest.leader").alias("leader"), F.col("guest.size").alias("guests"), "distance"))
    homes = visits.groupBy("home").agg(F.ceil(F.max("size") / BLOCK_SETS).alias("blocks"), F.ceil(F.sum("guests") / BLOCK_SETS).alias("turns"))
    share = F.xxhash64("id")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    columns = ["home", "block", "turn", "id", "n", "away", "sketch"]
    hosts = members.toDF(*(c if c != "leader" else "home" for c in members.columns))
    at_home = (hosts.join(homes, "home")
               .withColumn("block", F.pmod(share, "blocks")).withColumn("turn", every("turns")).select(columns).toDF(*columns))
    visiting = (visits.select("home", "leader", "distance").join(homes, "home").join(members, "leader")
                .withColumn("turn", F.pmod(share, "turns")).withColumn("block", every("blocks")).select(*columns, "distance"))

    def meet(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        if guests.empty or hosts.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        (n_x, away_x), (n_y, away_y) = ((t["n"].to_numpy(), t["away"].to_numpy()) for t in (guests, hosts))
        bits_x, bits_y = (np.stack(t["sketch"].to_numpy()) for t in (guests, hosts))
        away = away_x[:, None] + away_y
        # Two leaders were compared before, and sizes of linked sets agree to a quarter.
        x, y = np.nonzero((away > 0) & (guests["distance"].to_numpy()[:, None] <= 0.25 + away + 1e-9)
                          & (4 * n_x[:, None] >= 3 * n_y) & (4 * n_y >= 3 * n_x[:, None]))
        kept = [np.empty(0, bool)]
        for start in range(0, len(x), PAIRS_AT_ONCE):
            i, j = x[start:start + PAIRS_AT_ONCE], y[start:start + PAIRS_AT_ONCE]
            differing = np.bitwise_count(bits_x[i] ^ bits_y[j]).sum(axis=1, dtype=np.int64)
            kept.append(2 * differing <= (0.25 + 1e-9) * (n_x[i] + n_y[j] + differing))
        kept = np.concatenate(kept)
        return pd.DataFrame({"a": guests["id"].to_numpy()[x[kept]], "b": hosts["id"].to_numpy()[y[kept]]})

    key = ["home", "block", "turn"]
    return visiting.groupBy(key).cogroup(at_home.groupBy(key)).applyInPandas(meet, "a long, b long")


def remaining_links(lists: DataFrame, docs: DataFrame, sketches: DataFrame, first: DataFrame) -> DataFrame:
    """Links between sets that following a leader has not joined yet: (a, b)."""
    groups = components(first.filter("linked").select("a", "b"))
    led = first.filter("linked").groupBy("a").agg(F.min(F.struct("distance", "b")).alias("near"))
    known = (lists.join(groups, "id", "left").join(led.withColumnRenamed("a", "id"), "id", "left")
             .select("token", "place", "id", "n", F.coalesce("component", "id").alias("component"),
                     F.coalesce("near.b", "id").alias("leader"), F.coalesce("near.distance", F.lit(0.0)).alias("away")))
    per_token = Window.partitionBy("token")
    open_lists = saved(known.withColumn("low", F.min("component").over(per_token)).withColumn("high", F.max("component").over(per_token))
                             .filter("low < high").drop("low", "high"), "open-lists")

    def may_link(low_n: str, high_n: str, place: str) -> str:
        """Sizes must agree to a quarter, and what comes before the first common shingle counts as different."""
        return (f"4 * x.{high_n} >= 3 * y.{low_n} AND 4 * y.{high_n} >= 3 * x.{low_n}"
                f" AND 7 * (x.{place} + y.{place}) <= x.{high_n} + y.{high_n}")

    ranks = open_lists.groupBy("token", "leader", "component").agg(
        F.min("n").alias("low_n"), F.max("n").alias("high_n"), F.min("place").alias("place"), F.max("away").alias("away"))
    x, y = ranks.alias("x"), ranks.alias("y")
    meetings = (x.join(y, F.expr("x.token = y.token AND x.leader < y.leader AND x.component <> y.component AND "
                                 + may_link("low_n", "high_n", "place")))
                .groupBy(F.col("x.leader").alias("a"), F.col("y.leader").alias("b"))
                .agg(F.max(F.col("x.away") + F.col("y.away")).alias("slack")))
    seen = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance", "linked").distinct()
    meetings = saved(not_too_far(meetings, sketches).join(seen, ["a", "b"], "left"), "leader-meetings")
    fresh = compare(meetings.filter("distance IS NULL").select("a", "b"), docs)
    measured = saved(fresh.unionByName(meetings.filter("distance IS NOT NULL").select("a", "b", "distance", "linked"))
                     .join(meetings.select("a", "b", "slack"), ["a", "b"]), "leader-pairs")
    linked = first.select("a", "b", "linked").union(measured.select("a", "b", "linked")).filter("linked").select("a", "b")
    joined = components(linked)
    of_a, of_b = (joined.select(F.col("id").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab")
    near = (measured.filter("NOT linked AND slack > 0 AND distance <= 0.25 + slack + 1e-9").join(of_a, "a", "left").join(of_b, "b", "left")
            .filter("coalesce(component_a, a) <> coalesce(component_b, b)").select("a", "b", "distance"))
    near = cut_lineage(near)
    members = saved(open_lists.select("id", "n", "leader", "away").distinct()
                    .join(near.select(F.explode(F.array("a", "b")).alias("leader")).distinct(), "leader", "left_semi")
                    .join(sketches.select("id", "sketch"), "id"), "led-sets")
    followers = saved(follower_pairs(near, members), "follower-candidates")
    return measured.filter("linked").select("a", "b").union(compare(followers, docs).filter("linked").select("a", "b"))


def group_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with, directly or not.

    A text's set holds its distinct five-word shingles, A-Z lower-cased; a text with fewer words is one shingle.
    Texts without words, and null texts, are linked with nothing. Rows repeated under one doc_id count as one
    document but keep a row each. Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sets = saved(prefixes(texts, commonness(texts)), "shingle-prefixes")
    key = ["n_shingles", "sum_a", "sum_b"]
    firsts = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(key).agg(F.min("doc_id").alias("id"))
    firsts = cut_lineage(firsts)
    postings = (sets.filter("n_shingles > 0").join(firsts.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
                .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "token")))
    shared = postings.withColumn("members", F.count("*").over(Window.partitionBy("token"))).filter("members > 1").drop("members")
    lists = saved(shared, "shingle-lists")
    sketches = sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch").join(firsts.select("id"), "id", "left_semi")
    near_leaders = leader_pairs(lists, sketches)
    # Most texts share no rare shingle with another one and are never compared.
    met = saved(texts.join(lists.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "compared-texts")
    first = saved(compare(near_leaders, met), "leader-distances")
    links = first.filter("linked").select("a", "b").union(remaining_links(lists, met, sketches, first))
    groups = firsts.join(components(links), "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return (sets.select("doc_id", *key).join(groups, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Drop every document that is linked with one of smaller doc_id; the others keep all their columns.

    Of rows that repeat both doc_id and text, one is kept.
    """
    repeated = group_documents(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
