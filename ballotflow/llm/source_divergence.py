"""How the words of each source differ from those of its language and of other sources.

Two passes over the documents. The first counts, exactly, in how many documents each
term stands, and keeps the terms common enough to compare. These are dealt into shards,
each with a minimal perfect hash that stores its terms. The second pass gets the
hashes by broadcast, so that a term becomes a slot number without a shuffle of texts,
and counts terms in one dense array per source.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.jobs.common import scratch_dir
from ballotflow.llm.terms import LETTERS, Terms, TermTable
from ballotflow.llm.words import hash_spans, slices

SHARD_TERMS = 8192
WAVE_BYTES = 128 << 20
DENSE_SLOTS = 1 << 23  # slots that a task counts in before it hands its counts on
UNIT = 1_000_000_000


def by_value(column: pd.Series) -> Iterator[tuple[str, np.ndarray]]:
    """Each distinct value of a column with the positions that hold it."""
    codes, values = pd.factorize(column)
    order = np.argsort(codes, kind="stable")
    cuts = np.cumsum(np.bincount(codes, minlength=len(values)))[:-1]
    yield from zip(values, np.split(order, cuts), strict=True)


def common_terms(docs: DataFrame, least: int) -> DataFrame:
    """(lang, term) of the terms that at least ``least`` documents of a language hold."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in by_value(batch["lang"]):
                for texts in slices(batch["text"].to_numpy()[rows].tolist()):
                    terms = Terms(texts, LETTERS)
                    first, documents = terms.holders()
                    yield pd.DataFrame({"lang": lang, "term": terms.spelled(first), "documents": documents})

    found = docs.select("lang", "text").mapInPandas(count, "lang string, term binary, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("n")).where(F.col("n") >= least).select("lang", "term")


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard that each term belongs to, from bits of its hash that perfect hashes don't look at alone."""
    return ((hashes >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)


def hash_shards(terms: DataFrame, shard_terms: int) -> DataFrame:
    """Perfect hashes over (lang, term): lang, vocabulary (its terms), shards, shard, terms in slot order, and the hash.

    Shards hold about ``shard_terms`` terms, so no task builds a larger one.
    """
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    sizes = sizes.withColumn("shards", F.ceil(F.col("vocabulary") / shard_terms).cast("long"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["term"].map(len).to_numpy(np.int64)
            hashes = hash_spans(np.frombuffer(b"".join(batch["term"]), np.uint8), np.cumsum(lengths) - lengths)
            yield batch.assign(shard=(hashes >> np.uint64(20)) % batch["shards"].to_numpy(np.uint64))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        table = TermTable(group["term"].tolist())
        return group.iloc[:1].drop(columns="term").assign(terms=[table.terms], hash=pickle.dumps(table))

    columns = "lang string, vocabulary long, shards long"
    dealt = terms.join(sizes, "lang").select("lang", "vocabulary", "shards", "term").mapInPandas(
        deal, f"{columns}, term binary, shard long")
    return dealt.groupBy("lang", "shard").applyInPandas(build, f"{columns}, shard long, terms array<binary>, hash binary")


def count_wave(docs: DataFrame, tables: Broadcast) -> DataFrame:
    """(lang, source, shard, slot, count) of the terms that ``tables`` knows, summed over all documents.

    ``tables`` holds (lang, shards, shard, hash). A task counts in one dense array for each source and shard, and
    hands on what it has counted when the arrays together pass ``DENSE_SLOTS``.
    """

    def emit(counts: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), dense in counts.items():
            slots = np.flatnonzero(dense)
            whole = pa.array([0, len(slots)], pa.int32())  # each array is one list, which Arrow takes as it is
            lists = [pa.ListArray.from_arrays(whole, pa.array(values)) for values in (slots, dense[slots])]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([source]), pa.array([shard], pa.int64()), *lists],
                                             ["lang", "source", "shard", "slots", "counts"])
        counts.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = defaultdict(list)
        for lang, shards, shard, table in tables.value:
            known[lang].append((shards, shard, pickle.loads(table)))
        counts: dict[tuple, np.ndarray] = {}
        slots = 0
        for batch in map(pa.RecordBatch.to_pandas, batches):
            for lang, of_lang in by_value(batch["lang"]):
                for source, rows in by_value(batch["source"].iloc[of_lang]):
                    for texts in slices(batch["text"].to_numpy()[of_lang[rows]].tolist()):
                        terms = Terms(texts, LETTERS)
                        for shards, shard, table in known[lang]:
                            found = table.find(terms, np.flatnonzero(shard_of(terms.hashes, shards) == shard))
                            key = lang, source, shard
                            if key not in counts:
                                counts[key] = np.zeros(len(table), np.int64)
                                slots += len(table)
                            np.add.at(counts[key], found[found >= 0], 1)
                    if slots > DENSE_SLOTS:
                        yield from emit(counts)
                        slots = 0
        yield from emit(counts)

    found = docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, shard long, slots array<long>, counts array<long>")
    pairs = found.select("lang", "source", "shard", F.inline(F.arrays_zip("slots", "counts")).alias("slot", "count"))
    return pairs.groupBy("lang", "source", "shard", "slot").agg(F.sum("count").alias("count"))


def waves_of(tables: DataFrame, wave_bytes: int) -> Iterator[list]:
    """The rows of (lang, shards, shard, hash) in lists of at most ``wave_bytes`` together, one list on the driver at a time."""
    size = tables.agg(F.sum(F.octet_length("hash"))).first()[0] or 0
    waves = int(2 * size // wave_bytes) + 1
    for wave in range(waves):
        mine = F.pmod(F.xxhash64("lang", "shard"), F.lit(waves)) == wave
        yield [tuple(r) for r in tables.where(mine).select("lang", "shards", "shard", "hash").collect()]


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + (count + 1) / total in whole billionths, by long division, so that no product outgrows 64 bits."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def shard_values(counted: pd.DataFrame, tables: pd.DataFrame, k: int) -> pd.DataFrame:
    """What one shard adds to the distance of each pair of sources, and each source's most typical terms in it.

    ``counted`` has a row with slot -1 for each source, whose count is the total of its terms. Terms equal to the
    ``k``-th value stay too, as ties are settled over all shards.
    """
    heads = counted[counted["slot"] < 0].sort_values("source")
    body = counted[counted["slot"] >= 0]
    sources, totals = heads["source"].to_numpy(), heads["count"].to_numpy(np.int64)
    vocabulary = int(heads["vocabulary"].iloc[0])
    terms = tables["terms"].iloc[0] if len(tables) else []
    counts = np.zeros((len(sources), len(terms)), np.int64)
    np.add.at(counts, (np.searchsorted(sources, body["source"]), body["slot"].to_numpy(np.int64)), body["count"])
    whole = np.maximum(totals + vocabulary, 1)
    p = shares(counts, whole[:, None])
    of_lang = shares(counts.sum(axis=0), np.int64(max(totals.sum() + vocabulary, 1)))
    found = []
    for i, source in enumerate(sources):
        distance = ((p[i] - p) ** 2 // p).sum(axis=1)
        others = np.arange(len(sources)) != i
        found.append(pd.DataFrame({"source": source, "part": "pair", "item": sources[others], "value": distance[others]}))
        typical = np.flatnonzero((counts[i] > 0) & (p[i] > of_lang))
        value = (p[i, typical] - of_lang[typical]) ** 2 // of_lang[typical]
        if len(value) > k:
            best = value >= np.partition(value, -k)[-k]
            typical, value = typical[best], value[best]
        found.append(pd.DataFrame({"source": source, "part": "term", "item": [terms[t].decode() for t in typical], "value": value}))
    return pd.concat(found).assign(lang=counted["lang"].iloc[0])


def audit_sources(docs: DataFrame, least_documents: int = 3, k: int = 200, shard_terms: int = SHARD_TERMS,
                  wave_bytes: int = WAVE_BYTES) -> DataFrame:
    """Rank, for each source of each language, the other sources by distance and its own most typical terms.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; those in fewer
    than ``least_documents`` documents of their language don't count. A term's share is
    smoothed by one occurrence and held in whole billionths. ``value`` is the squared
    difference of two shares over the second, summed over all terms for part ``pair``, and
    against the whole language for part ``term``, of which the first ``k`` are kept.

    Null texts, languages and sources count as empty ones. Repeated rows are documents of
    their own, other columns are ignored, and an empty table gives an empty result. A
    source without terms is compared all the same; without common terms, distances are 0.

    The perfect hashes are broadcast in waves of at most about ``wave_bytes``; every wave
    reads all documents.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    common_terms(docs, least_documents).write.parquet(f"{folder}/terms")
    hash_shards(spark.read.parquet(f"{folder}/terms"), shard_terms).write.parquet(f"{folder}/hashes")
    tables = spark.read.parquet(f"{folder}/hashes")
    for number, wave in enumerate(waves_of(tables, wave_bytes)):
        shared = spark.sparkContext.broadcast(wave)
        count_wave(docs, shared).write.parquet(f"{folder}/counts/wave={number}")
        shared.destroy()
    counts = spark.read.parquet(f"{folder}/counts").drop("wave")

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    sizes = tables.groupBy("lang").agg(F.first("vocabulary").alias("vocabulary"), F.first("shards").alias("shards"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    heads = groups.select("lang", "source", F.explode(F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)).alias("shard"),
                          F.lit(-1).cast("long").alias("slot"), F.coalesce("count", F.lit(0)).alias("count"),
                          F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"))
    by_shard = heads.unionByName(counts, allowMissingColumns=True).groupBy("lang", "shard")
    values = by_shard.cogroup(tables.select("lang", "shard", "terms").groupBy("lang", "shard")).applyInPandas(
        lambda counted, hashed: shard_values(counted, hashed, k), "lang string, source string, part string, item string, value long")
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= k))
