"""Packing tokenised documents into training sequences of a fixed length.

Documents are encoded and cut where the text is read. Only their lengths and
checksums are dealt into groups, and each group fills sequences by the
sum-of-squares rule: a piece goes where the squared numbers of open sequences
per remaining gap become smallest, which keeps every gap size in supply.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.llm.words import SpacedWords, WordTable, hash_spans, slices

GROUP_ROWS = 40_000
KEPT_WORDS = 500_000
# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(model: dict, special: set[str]) -> dict[bytes, int]:
    """Ids by byte string. The file writes bytes that don't print as the characters from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printed}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    return {bytes(byte_of[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}


class IdEncoder:
    """Encodes texts with the byte-level BPE file ``tokenizer_file``, exactly as its library does.

    The split pattern always cuts before a single space that stands between
    other characters, so each distinct word between such spaces is encoded once.
    Texts in which a space touches other white space, or which hold the name of
    a special token, go to the library whole.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        import tokenizers

        self.library = tokenizers.Tokenizer.from_file(tokenizer_file)
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        vocabulary = byte_vocabulary(json.loads(self.library.to_str())["model"], special)
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece[:1] == b" "]] = True
        self.forget()

    def forget(self) -> None:
        """Empty the table of known words: the ids of row ``r`` are ``ids[at[r]:at[r] + size[r]]``."""
        self.table, self.ids = WordTable(), np.empty(0, np.uint32)
        self.at, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Add words, spaces in front included; a size of -1 marks words that can't be encoded on their own."""
        alone = [w[:1] != " " for w in words]
        apart = [w == " " or w[-1:].isspace() or w[1:2].isspace() and w[0] == " " or bool(self.special.search(w))
                 for w in words]
        spaced = "".join([w for w, a, b in zip(words, alone, apart, strict=True) if not (a or b)])
        ids = np.array(self.plain.encode_ordinary(spaced), np.uint32)
        sizes = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
        size = np.full(len(words), -1)
        size[~(np.array(alone) | apart)] = sizes
        firsts = [i for i, (a, b) in enumerate(zip(alone, apart, strict=True)) if a and not b]
        first_ids = [self.plain.encode_ordinary(words[i]) for i in firsts]
        at = np.cumsum(np.maximum(size, 0)) - np.maximum(size, 0)
        ends = len(ids) + np.cumsum([len(x) for x in first_ids], dtype=np.int64)
        size[firsts] = [len(x) for x in first_ids]
        at[firsts] = ends - size[firsts]
        self.at, self.size = np.append(self.at, at + len(self.ids)), np.append(self.size, size)
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in first_ids for i in x], np.uint32)])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian 32-bit numbers."""
        for part in slices(texts):
            if len(self.table) > KEPT_WORDS:
                self.forget()
            words = SpacedWords(part)
            codes = words.codes.copy()
            codes[words.starts[words.first[:-1]]] = 0  # nothing stands before a text's first word
            begins = np.zeros(len(words.starts), np.int64)
            begins[words.first[:-1]] = 1
            rows = self.table.rows_of(hash_spans(codes, words.starts), lambda new, w=words, skip=begins: self.learn(
                [w.text[a:b].decode() for a, b in zip((w.starts + skip)[new], w.ends[new], strict=True)]))
            size = self.size[rows]
            whole = np.add.reduceat(size < 0, words.first[:-1]) > 0
            size = np.maximum(size, 0)
            total = np.append(0, np.cumsum(size))
            ids = self.ids[np.repeat(self.at[rows] - total[:-1], size) + np.arange(total[-1])].astype("<u4").tobytes()
            cuts = (4 * total[words.first]).tolist()
            for i, text in enumerate(part):
                if whole[i]:
                    yield np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                else:
                    yield ids[cuts[i]:cuts[i + 1]]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> IdEncoder:
    """One encoder per Python worker, so that its cache serves later tasks too."""
    return IdEncoder(tokenizer_file)


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``. A null
    text counts as empty: its one piece holds just ``end_id``. ``with_ids`` adds
    each piece's ids as little-endian 32-bit numbers.
    """
    ending = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer_file).encode(batch["text"].tolist()), strict=True):
                ids += ending
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(part), part)[:len(names)])
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": batch["doc_id"].dtype})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pieces, schema)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, longest pieces first, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    never = np.int64(1 << 60)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum of squares by 2 (count[g - size] - count[g] + 1),
        # one less if that fills it. A new sequence is opened only when no open one has room.
        change = 2 * (count[:capacity - size] - count[size:capacity] + 1)
        change[:1] -= 1
        change[count[size:capacity] == 0] = never
        best = int(change.argmin()) if len(change) else -1
        if best >= 0 and change[best] < never:
            gap = best + size
            at = open_with_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, at = capacity, used
            used += 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            open_with_gap[gap - size].append(at)
            count[gap - size] += 1
    return sequence, offset


def place_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; sequences are filled from 0 without gaps.

    Pieces are dealt by ``doc_id`` and ``piece`` into ``groups`` that are packed on their own, so a long
    document spreads over all of them.
    """

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = fill_sequences(group["length"].to_numpy(), capacity)
        group = group.drop(columns="pack_group")
        return group.assign(sequence_id=sequence * groups + key[0], offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   group_rows: int = GROUP_ROWS, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Repeated rows are packed as documents of their own, columns other than
    ``doc_id`` and ``text`` are ignored, and an empty table gives an empty result.
    ``group_rows`` is about how many documents one task packs.
    """
    groups = max(1, round(docs.count() / group_rows))
    return place_pieces(cut_pieces(docs, tokenizer_file, capacity, end_id, with_ids), capacity, groups)
