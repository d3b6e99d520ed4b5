"""Packing documents into training sequences as they are read.

Each partition keeps a fixed number of sequences open, whatever its size. A document
goes where the least room is left over; where it fits nowhere, the fullest sequence
is closed to make way for a new one. What is still open at the end of a partition is
merged with the leftovers of the others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.jobs.common import scratch_dir
from ballotflow.llm.packing import encoder

OPEN_SEQUENCES = 256
MERGED_ROWS = 20_000
# Sequences are numbered in blocks of 2^32: one for each partition, and from this one on for each group of leftovers.
FIRST_MERGED_BLOCK = 1 << 30
PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]


class OpenSequences:
    """At most ``limit`` sequences that still have room, each a list of (length, piece)."""

    def __init__(self, limit: int, capacity: int):
        self.limit, self.capacity = limit, capacity
        self.by_gap: list[tuple[int, int]] = []  # (room left, number), least room first
        self.content: dict[int, list] = {}
        self.opened = 0

    def place(self, length: int, piece: tuple) -> Iterator[list]:
        """Put a piece where it leaves the least room; yields the sequences that this closes."""
        at = bisect_left(self.by_gap, (length, -1))
        if at < len(self.by_gap):
            gap, number = self.by_gap.pop(at)
        else:
            if len(self.by_gap) == self.limit:
                yield self.content.pop(self.by_gap.pop(0)[1])
            gap, number = self.capacity, self.opened
            self.content[number] = []
            self.opened += 1
        self.content[number].append((length, piece))
        if gap > length:
            insort(self.by_gap, (gap - length, number))
        else:
            yield self.content.pop(number)


def piece_of(doc_id: object, start: int, ids: bytes, doc_tokens: int) -> tuple[int, tuple]:
    """A run of a document's ids with its length in tokens."""
    return len(ids) // 4, (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, ids)


def laid_out(sequence: list, number: int) -> Iterator[tuple]:
    """The pieces of a sequence, each with the sequence's number and its offset there."""
    offset = 0
    for length, piece in sequence:
        yield *piece, number, offset
        offset += length


def power_runs(sequence: list) -> Iterator[list]:
    """Cut a sequence into runs whose lengths are powers of two, the longest first."""
    left = sum(length for length, _ in sequence)
    run, room = [], 1 << left.bit_length() - 1
    for _, (doc_id, start, length, _, doc_tokens, ids) in sequence:
        done = 0
        while done < length:
            taken = min(room, length - done)
            run.append(piece_of(doc_id, start + done, ids[4 * done:4 * (done + taken)], doc_tokens))
            done, room, left = done + taken, room - taken, left - taken
            if not room:
                yield run
                run, room = [], 1 << left.bit_length() - 1 if left else 0


def pack_partitions(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, limit: int, with_ids: bool) -> DataFrame:
    """Encode and pack each partition on its own; pieces of sequences that stay open have no ``sequence_id``."""
    ending = np.array([end_id], "<u4").tobytes()
    columns = [*PIECE, "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        closed = TaskContext.get().partitionId() << 32
        sequences = OpenSequences(limit, capacity)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer_file).encode(batch["text"].tolist()), strict=True):
                ids += ending
                for at in range(0, len(ids), 4 * capacity):
                    for done in sequences.place(*piece_of(doc_id, at // 4, ids[at:at + 4 * capacity], len(ids) // 4)):
                        rows += laid_out(done, closed)
                        closed += 1
            found = pd.DataFrame(rows, columns=columns)
            yield found if with_ids else found.assign(ids=None)
        rest = [(*piece, None, None) for sequence in sequences.content.values() for _, piece in sequence]
        yield pd.DataFrame(rest, columns=columns)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        pack, f"doc_id {doc_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary, sequence_id long, offset long")


def merge_leftovers(pieces: DataFrame, capacity: int, groups: int, with_ids: bool) -> DataFrame:
    """Pack the pieces of open sequences anew, longest first, in ``groups`` of their own.

    A sequence that stays short is cut into runs whose lengths are powers of two, which need no padding.
    """

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequences = OpenSequences(len(group), capacity)
        done = []
        for piece in group.sort_values("length", ascending=False)[PIECE].itertuples(index=False, name=None):
            done += sequences.place(piece[2], piece)
        for sequence in sequences.content.values():
            length = sum(n for n, _ in sequence)
            done += [sequence] if length > capacity - capacity // 32 else power_runs(sequence)
        first = (FIRST_MERGED_BLOCK + key[0]) << 32
        rows = [row for number, sequence in enumerate(done) for row in laid_out(sequence, first + number)]
        found = pd.DataFrame(rows, columns=[*PIECE, "sequence_id", "offset"])
        return found if with_ids else found.assign(ids=None)

    dealt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.groupBy(dealt.alias("merge_group")).applyInPandas(pack, pieces.schema)


def pack_stream(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, open_sequences: int = OPEN_SEQUENCES,
                with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece of a document.

    Documents end with ``end_id``; those longer than ``capacity`` are cut, and so are some of
    the last ones merged. ``with_ids`` returns each piece's ids as little-endian 32-bit numbers.

    A null text counts as empty: just ``end_id``. Repeated rows are packed as documents of their
    own, columns other than ``doc_id`` and ``text`` are ignored, and an empty table gives an empty result.
    """
    folder = scratch_dir(docs.sparkSession, "stream-packing")
    pack_partitions(docs, tokenizer_file, capacity, end_id, open_sequences, with_ids).write.parquet(folder)
    packed = docs.sparkSession.read.parquet(folder)
    rest = packed.where(F.col("sequence_id").isNull())
    groups = rest.count() // MERGED_ROWS + 1
    whole = packed.where(F.col("sequence_id").isNotNull()).unionByName(merge_leftovers(rest, capacity, groups, with_ids))
    return whole if with_ids else whole.drop("ids")
