"""Document quality scores, learned from trusted good documents and unlabelled ones.

Negative examples are never shown to the model. It minimises the non-negative
unbiased risk: the loss on trusted positives, plus the loss of calling unlabelled
text negative less the share of that loss that the positives among it explain.
Features describe how a text is written, not which words it holds, so they carry
over between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotflow.llm.words import SpacedWords, hash_spans, slices

SAMPLE_ROWS = 20_000
SIGNS = b"|!#%&*$.,;:?\"'()[]{}<>=+-_/\\@^~`"
CLASSES = 6 + len(SIGNS)


def _byte_classes() -> np.ndarray:
    """Small letters, capitals, digits, white space, other control bytes, bytes beyond ASCII, then each sign."""
    table = np.full(256, 4)
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[ord("0"):ord("9") + 1] = 0, 1, 2
    table[[32, 9, 10, 13]], table[128:] = 3, 5
    table[list(SIGNS)] = 6 + np.arange(len(SIGNS))
    return table


BYTE_CLASS = _byte_classes()


def features(texts: list[str]) -> np.ndarray:
    """One row of style features per text; every value lies between about 0 and 2."""
    rows = []
    for part in slices(texts):
        words = SpacedWords(part)
        n_words = np.diff(words.first)
        doc = np.repeat(np.arange(len(part)), n_words)
        lengths = np.diff(np.append(words.starts, len(words.codes)))
        sizes = np.add.reduceat(lengths, words.first[:-1])
        classes = np.repeat(np.arange(len(part)) * CLASSES, sizes) + BYTE_CLASS[words.codes]
        shares = np.bincount(classes, minlength=len(part) * CLASSES).reshape(-1, CLASSES) / sizes[:, None]
        hashes = hash_spans(words.codes, words.starts)
        repeated = np.append(False, (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]))
        order = np.lexsort((hashes, doc))
        first = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1]))
        distinct = np.bincount(doc[order][first], minlength=len(part))
        capitals = shares[:, 1] / np.maximum(shares[:, 0] + shares[:, 1], 1e-9)
        rows.append(np.column_stack([
            np.sqrt(shares), np.sqrt(np.bincount(doc[repeated], minlength=len(part)) / n_words), np.sqrt(capitals),
            np.log1p(distinct) / np.log1p(n_words), np.log1p(n_words) / 10, np.minimum(sizes / n_words, 40) / 20,
            np.sqrt(shares[:, 6:14].sum(axis=1) - shares[:, 6:14].max(axis=1))]))
    return np.concatenate(rows) if rows else np.empty((0, CLASSES + 6))


@dataclass
class QualityModel:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        z = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05,
        decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps; without rows of either kind, every score is ``prior``."""
    width = positive.shape[1]
    start = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), start)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]) for x in (positive, unlabelled))
    w = np.append(np.zeros(width), start)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        # Below zero the model explains more than there is: step back along that part alone.
        gradient = prior * (p.T @ (sp - 1)) / len(p) + slope if negative_risk >= 0 else -slope
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` trusted positives and as many unlabelled documents, none of them held out.

    The class prior is a low estimate of the share of good documents among the training labels. Both samples
    take the ids with the smallest hashes, so they are the same on every run.
    """
    usable = labels.filter(~is_held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    share, n = usable.agg(F.avg((F.col("quality") == 1).cast("double")), F.count("*")).first()
    # Two standard errors below the estimate: a prior above the true one would leave no loss for poor texts.
    share = 0.5 if share is None else share - 2 * (share * (1 - share) / min(n, sample_rows)) ** 0.5
    prior = min(max(share, 0.02), 0.98)

    def sample(ids: DataFrame, kind: int) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).withColumn("kind", F.lit(kind))

    chosen = sample(usable.filter("quality = 1"), 1).union(
        sample(docs.filter(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()), 0))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"kind": batch["kind"], "row": features(batch["text"].tolist()).tolist()})

    # At most two samples of ids: a broadcast of fixed size.
    picked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = picked.select("kind", "text").mapInPandas(rows, "kind int, row array<double>").toPandas()
    both = [np.array(found["row"][found["kind"] == k].tolist()).reshape(-1, CLASSES + 6) for k in (1, 0)]
    return fit(both[0], both[1], prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(features(texts.tolist())))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document and call those from ``threshold`` on good; one row per input row.

    Repeated rows are scored alike, columns other than ``doc_id`` and ``text`` are
    ignored, and an empty table gives an empty result.
    """
    model = train(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.filter(quality_score(F.col("text"), train(docs, labels)) >= threshold)
