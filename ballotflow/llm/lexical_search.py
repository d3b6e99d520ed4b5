"""Ranking all documents for each of many short texts by the terms they share.

Scores are sums of whole numbers: a term's weight falls with the number of
documents that hold it, and a document's impact for a term rises with the term's
share of the document. Both are laid out as dense tiles, the items' weights over
the few terms these items use, the documents' impacts over the same terms, and one
matrix product scores a tile of items against a block of documents. Floating-point
products of whole numbers are exact below 2^53, which the tile sizes guarantee.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.jobs.common import scratch_dir
from ballotflow.llm.terms import LETTERS_AND_DIGITS, Terms, TermTable
from ballotflow.llm.words import slices

TILE_ITEMS = 64
# An impact is below 2^20. With weights cut into digits of 20 bits, a product is below 2^40, and 2^13 of them add up
# to less than 2^53.
DIGIT_BITS = 20
TILE_TERMS = 1 << 13
WAVE_BYTES = 32 << 20
NO_ID = (1 << 63) - 1


@dataclass
class Tile:
    """Some items with the terms that they use: ``counts[item, term]`` over the table slots ``terms``."""

    first_item: int
    terms: np.ndarray
    counts: np.ndarray

    def digits(self, weight: np.ndarray) -> list[np.ndarray]:
        """Weights times counts, as float matrices of 20-bit digits, lowest first."""
        values = self.counts * weight[self.terms]
        return [(values >> shift & (1 << DIGIT_BITS) - 1).astype(np.float64)
                for shift in range(0, max(int(values.max(initial=0)).bit_length(), 1), DIGIT_BITS)]


def item_tiles(texts: list[bytes]) -> tuple[TermTable, list[Tile]]:
    """The table of all terms of the items, and the items in tiles of limited width."""
    found = Terms(texts, LETTERS_AND_DIGITS)
    number, first = found.numbered()
    table = TermTable(found.spelled(first))
    slot = table.find(found, np.arange(len(found.starts)))
    tiles = []
    for at in range(0, len(texts), TILE_ITEMS):
        inside = (found.text >= at) & (found.text < at + TILE_ITEMS)
        used = np.unique(slot[inside])
        for part in np.split(used, range(TILE_TERMS, len(used), TILE_TERMS)):
            counts = np.zeros((min(TILE_ITEMS, len(texts) - at), len(part)), np.int64)
            here = inside & np.isin(slot, part)
            np.add.at(counts, (found.text[here] - at, np.searchsorted(part, slot[here])), 1)
            tiles.append(Tile(at, part, counts))
    return table, tiles


def corpus_counts(docs: DataFrame, table: TermTable) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each term of ``table``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        totals = np.zeros(len(known) + 2, np.int64)  # one for each term, then documents and all terms
        for batch in batches:
            for texts in slices(batch["text"].tolist()):
                terms = Terms(texts, LETTERS_AND_DIGITS)
                slot = known.find(terms, np.arange(len(terms.starts)))
                held = np.unique(terms.text[slot >= 0] * len(known) + slot[slot >= 0]) % max(len(known), 1)
                totals[:-2] += np.bincount(held, minlength=len(known))
                totals[-2:] += len(np.unique(terms.text)), len(terms.starts)
        filled = np.flatnonzero(totals)
        yield pd.DataFrame({"place": filled, "total": totals[filled]})

    # At most one row for each term of the items and two more reach the driver.
    sums = docs.select("text").mapInPandas(count, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    shared.destroy()
    totals = np.zeros(len(table) + 2, np.int64)
    for place, total in sums:
        totals[place] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Best:
    """The ``k`` best documents met so far for each item; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * items
        self.least = np.ones(items, np.int64)  # a score below this one can't enter

    def add(self, first_item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer documents to the items from ``first_item`` on: one row of ``scores`` for each item."""
        for row in np.flatnonzero(scores.max(axis=1, initial=0) >= self.least[first_item:first_item + len(scores)]).tolist():
            item = first_item + row
            enters = np.flatnonzero(scores[row] >= self.least[item])
            score = np.append(self.found[item][0], scores[row, enters])
            doc = np.append(self.found[item][1], ids[enters])
            order = np.lexsort((doc, -score))[:self.k]
            self.found[item] = score[order], doc[order]
            if len(order) == self.k:
                self.least[item] = score[order[-1]]


def impacts(frequency: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term that occurs ``frequency`` times adds to a document of ``length`` terms, per unit of weight."""
    relative = 25 + 75 * length * documents // all_terms
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * relative)


def search_wave(docs: DataFrame, items: list, k: int, folder: str) -> None:
    """Append each task's ``k`` best documents for each (item_id, text) of ``items`` to the table at ``folder``."""
    table, tiles = item_tiles([text.encode() for _, text in items])
    documents, all_terms, holders = corpus_counts(docs, table)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((table, [(t.first_item, t.terms, t.digits(weight)) for t in tiles]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, weights = shared.value
        best = Best(len(items), k)
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for texts in slices(batch["text"].tolist()):
                terms = Terms(texts, LETTERS_AND_DIGITS)
                slot = known.find(terms, np.arange(len(terms.starts)))
                length = np.bincount(terms.text, minlength=len(texts))
                pair, frequency = np.unique(slot[slot >= 0] * len(texts) + terms.text[slot >= 0], return_counts=True)
                term, doc = np.divmod(pair, len(texts))
                impact = impacts(frequency, length[doc], documents, max(all_terms, 1))
                scores: dict[int, np.ndarray] = {}
                for first_item, used, digits in weights:
                    tile = np.zeros((len(used), len(texts)))
                    column = np.searchsorted(used, term)
                    inside = np.flatnonzero(np.append(used, -1)[column] == term)
                    tile[column[inside], doc[inside]] = impact[inside]
                    sums = sum((d @ tile).astype(np.int64) << DIGIT_BITS * i for i, d in enumerate(digits))
                    scores[first_item] = scores.get(first_item, 0) + sums
                for first_item, sums in scores.items():
                    best.add(first_item, sums, ids[done:done + len(texts)])
                done += len(texts)
        rows = [(item, doc, score) for item, (found, at) in enumerate(best.found)
                for score, doc in zip(found.tolist(), at.tolist(), strict=True)]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    found = docs.mapInPandas(search, "item long, doc_id long, score long")
    named = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    found.join(named, "item").select("item_id", "doc_id", "score").write.mode("append").parquet(folder)
    shared.destroy()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, wave_bytes: int = WAVE_BYTES) -> DataFrame:
    """The ``k`` highest-scoring documents for each item, with their rank; equal scores by ascending ``doc_id``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Only
    scores above 0 count. Null texts have no terms; documents without an id come last
    among equals and keep a null id. Repeated documents are ranked one by one. Items of
    one ``item_id`` are read as one, repeats of a text once; items without an id are one
    too. Other columns are ignored, and an empty table of either kind gives an empty result.

    Each task gets the items' terms whole, so items are searched in waves of about
    ``wave_bytes`` of text; every wave reads all documents.
    """
    spark = docs.sparkSession
    texts = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    waves = size // wave_bytes + 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    folder = scratch_dir(spark, "search")
    spark.createDataFrame([], "item_id long, doc_id long, score long").write.parquet(folder)
    for wave in range(waves):
        dealt = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(waves)) == wave).orderBy("item_id").collect()
        if dealt:
            search_wave(docs, dealt, k, folder)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
