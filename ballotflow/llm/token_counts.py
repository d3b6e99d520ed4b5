"""Token counts of a sentencepiece BPE model, by merging batches of words in numpy.

Spaces only ever begin a piece, so a text falls into words that merge on their
own. Words not met before are laid end to end in one array. Each step finds every
word's lowest-ranked neighbouring pair, merges all of those at once and drops
the words that have no pair left. Counts per word are kept for later texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotflow.llm.words import SpacedWords, WordTable, hash_spans, slices

SPACE = "▁"
LONG_WORD = 200  # symbols; longer words go to the library, one by one
KEPT_WORDS = 600_000
NO_RANK = np.int64(1 << 40)


class PieceCounter:
    """Counts the tokens of texts as the sentencepiece model in ``model_file`` does."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        sp = self.library
        plain = [i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        self.size = sp.get_piece_size()
        self.symbols = {piece: i for piece, i in ids.items() if len(piece) == 1}
        # Any two neighbours whose joined text is a piece may merge; better scores go first.
        pairs = sorted((ids[piece[:cut]] * self.size + ids[piece[cut:]], round(-sp.get_score(i)), i)
                       for piece, i in ids.items() for cut in range(1, len(piece))
                       if piece[:cut] in ids and piece[cut:] in ids)
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.table, self.counts = WordTable(), np.empty(0, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; ``NO_RANK`` where the two don't merge."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NO_RANK), self.merged[at]

    def merge_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, given without the space that begins it."""
        text = "".join([SPACE + w for w in words]).replace(" ", SPACE)
        lengths = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters, spelled = np.unique(codes, return_inverse=True)
        known = np.array([self.symbols.get(chr(c), -1) for c in letters], np.int64)
        # A character without a piece of its own becomes one token per byte.
        bytes_each = np.array([len(chr(c).encode()) if k < 0 else 1 for c, k in zip(letters, known, strict=True)])
        symbol, weight = known[spelled], bytes_each[spelled]
        word = np.repeat(np.arange(len(words)), lengths)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, word, weight)
        rank, into = self.pair_ranks(symbol[:-1], symbol[1:])
        rank, into = np.append(rank, NO_RANK), np.append(into, 0)
        rank[np.append(word[1:] != word[:-1], True)] = NO_RANK
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            live = best < NO_RANK
            if not live.all():
                keep = np.repeat(live, sizes)
                symbol, word, rank, into = symbol[keep], word[keep], rank[keep], into[keep]
                best, sizes = best[live], sizes[live]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]  # the leftmost of equal pairs
            counts[word[hits]] -= 1
            symbol[hits], rank[hits] = into[hits], rank[hits + 1]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            symbol, word, rank, into = symbol[keep], word[keep], rank[keep], into[keep]
            hits -= np.arange(len(hits))
            for at in (hits, hits[hits > 0] - 1):  # only pairs that touch a merged symbol change
                at = at[at + 1 < len(symbol)]
                at = at[word[at] == word[at + 1]]
                rank[at], into[at] = self.pair_ranks(symbol[at], symbol[at + 1])
        return counts

    def learn(self, words: list[str]) -> None:
        """Add the counts of new words, given without the space that begins them."""
        long = np.array([len(w) >= LONG_WORD for w in words])
        counts = np.zeros(len(words), np.int64)
        if not long.all():
            counts[~long] = self.merge_counts([w for w in words if len(w) < LONG_WORD])
        counts[long] = [len(self.library.encode(w)) for w in words if len(w) >= LONG_WORD]
        self.counts = np.append(self.counts, counts)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        done = 0
        for part in slices(texts):
            if len(self.table) > KEPT_WORDS:
                self.table, self.counts = WordTable(), np.empty(0, np.int64)
            words = SpacedWords([t.replace(SPACE, " ") for t in part])
            words.join_spaces()
            rows = self.table.rows_of(hash_spans(words.codes, words.starts), lambda new, w=words: self.learn(w.spelled(new, 1)))
            total = np.append(0, np.cumsum(self.counts[rows]))[words.first]
            counts[done:done + len(part)] = np.diff(total)
            done += len(part)
        counts[[not t for t in texts]] = 0
        return counts


@functools.lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    """One counter per Python worker, so that its cache serves later tasks too."""
    return PieceCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of a text column under a sentencepiece BPE model; null and empty texts have none.

    No begin or end token is added, and the names of special tokens inside a
    text count as ordinary characters.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(counter(model_file).count(texts.tolist()))

    return count(F.coalesce(text, F.lit("")))


def document_lengths(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens per document, and whether it has more than ``limit`` tokens.

    One row per input row, repeated rows included; columns other than ``doc_id``
    and ``text`` are ignored. An empty table gives an empty result.
    """
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_count(F.col("text"), model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
