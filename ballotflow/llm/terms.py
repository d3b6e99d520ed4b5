"""Terms of many texts at once, and minimal perfect hashes that know their terms.

A term is the longest possible run of certain bytes, with A-Z lower-cased. As no
byte of a multi-byte character is below 0x80, runs can be cut from UTF-8 as it is.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from ballotflow.llm.words import hash_spans, mix

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LETTERS = np.zeros(256, bool)  # letters and everything outside ASCII
LETTERS[97:123] = LETTERS[128:] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True

PADDING = bytes(8)
SHORT = 64  # bytes up to which many terms are compared at once

SPREAD = 1.6  # places per key on each level of a perfect hash
LEVEL_STEP = 0xD6E8FEB86659FD93


def eights(codes: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number each; ``codes`` ends with ``PADDING``."""
    return np.ndarray((len(codes) - 7,), "<u8", codes, strides=(1,))


def same_spans(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, other_codes: np.ndarray,
               other_starts: np.ndarray, other_lengths: np.ndarray) -> np.ndarray:
    """Whether each span holds the same bytes as its partner, which is compared eight bytes at a time."""
    same = lengths == other_lengths
    pairs = np.flatnonzero(same)
    numbers, other_numbers = eights(codes), eights(other_codes)
    for done in range(0, SHORT, 8):
        left = lengths[pairs] - done
        beyond = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)  # bits after the span
        equal = (numbers[starts[pairs] + done] ^ other_numbers[other_starts[pairs] + done]) << beyond == 0
        same[pairs[~equal]] = False
        pairs = pairs[equal & (left > 8)]
    for i in pairs.tolist():
        a, b, n = starts[i], other_starts[i], lengths[i]
        same[i] = np.array_equal(codes[a:a + n], other_codes[b:b + n])
    return same


class Terms:
    """The terms of some texts, given as UTF-8: their places, hashes and the number of their text."""

    def __init__(self, texts: list[bytes], inside: np.ndarray):
        self.codes = np.frombuffer(b"\0".join([b"", *texts, PADDING]).translate(LOWER), np.uint8)
        held = inside[self.codes]
        edges = np.flatnonzero(held[1:] != held[:-1]) + 1
        self.starts, self.lengths = edges[::2], edges[1::2] - edges[::2]
        begins = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.text = np.searchsorted(begins, self.starts, "right") - 1
        self.hashes = hash_spans(self.codes[held], np.cumsum(self.lengths) - self.lengths)

    def spelled(self, spans: np.ndarray) -> list[bytes]:
        """Some terms as bytes."""
        return [self.codes[a:a + n].tobytes() for a, n in zip(self.starts[spans], self.lengths[spans], strict=True)]

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each span, equal for equal terms only, and one span for each number.

        Leaves in ``order`` all spans by term and text.
        """
        self.order = np.argsort(self.hashes, kind="stable")
        ordered = self.hashes[self.order]
        begins = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
        first, number = self.order[begins], np.empty(len(ordered), np.int64)
        number[self.order] = np.cumsum(begins) - 1
        mates = first[number]
        twins = np.flatnonzero(~same_spans(self.codes, self.starts, self.lengths, self.codes, self.starts[mates], self.lengths[mates]))
        known: dict[bytes, int] = {}
        for span, term in zip(twins.tolist(), self.spelled(twins), strict=True):  # other terms with the hash of a first one
            if term not in known:
                known[term] = len(first)
                first = np.append(first, span)
            number[span] = known[term]
        if known:
            self.order = np.lexsort((self.text, number))
        return number, first

    def holders(self) -> tuple[np.ndarray, np.ndarray]:
        """One span for each distinct term, and the number of texts that hold the term."""
        number, first = self.numbered()
        text, number = self.text[self.order], number[self.order]
        met = np.append(True, (text[1:] != text[:-1]) | (number[1:] != number[:-1]))[:len(number)]
        return first, np.bincount(number[met], minlength=len(first))


class TermTable:
    """A minimal perfect hash over distinct terms that keeps the terms themselves.

    Each level marks the places that exactly one of the remaining keys hashes to; a
    key's slot is the number of marks before its own. A term that isn't in the table
    may reach a mark too, so what is found counts only if the stored term is equal.
    """

    def __init__(self, terms: list[bytes]):
        lengths = np.array([len(t) for t in terms], np.int64)
        hashes = hash_spans(np.frombuffer(b"".join(terms), np.uint8), np.cumsum(lengths) - lengths)
        _, first, shared = np.unique(hashes, return_index=True, return_counts=True)
        remaining = hashes[first[shared == 1]]
        marks, self.sizes = [], []
        while len(remaining):
            size = int(SPREAD * len(remaining)) // 64 * 64 + 64
            at = self.place(remaining, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            marks.append(alone)
            self.sizes.append(size)
            remaining = remaining[~alone[at]]
        bits = np.concatenate([*marks, np.zeros(64, bool)])
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        slots = self.slots(hashes)
        # Keys that share a 64-bit hash can't be told apart by it; they take the last slots.
        twins = np.flatnonzero(np.isin(hashes, hashes[first[shared > 1]]))
        slots[twins] = len(terms) - len(twins) + np.arange(len(twins))
        self.twins = {terms[i]: int(slots[i]) for i in twins}
        self.twin_hashes = np.unique(hashes[twins])
        self.terms = [terms[i] for i in np.argsort(slots)]
        self.codes = np.frombuffer(b"".join([*self.terms, PADDING]), np.uint8)
        self.lengths = lengths[np.argsort(slots)]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __len__(self) -> int:
        return len(self.terms)

    @staticmethod
    def place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        """Where hashes fall on a level of ``size`` places."""
        return (mix(hashes + np.uint64(LEVEL_STEP * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that each hash leads to, or -1; only hashes of stored terms lead to the right one."""
        found = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for level, (base, _) in enumerate(pairwise(np.cumsum([0, *self.sizes]).tolist())):
            at = base + self.place(hashes[left], level, self.sizes[level])
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            marked = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[marked]] = (self.before[at >> 6] + below)[marked]
            left = left[~marked]
        return found

    def find(self, terms: Terms, spans: np.ndarray) -> np.ndarray:
        """The slot of each of the spans ``spans``, or -1 where the table lacks the term."""
        found = self.slots(terms.hashes[spans])
        hit = np.flatnonzero(found >= 0)
        right = same_spans(terms.codes, terms.starts[spans[hit]], terms.lengths[spans[hit]], self.codes,
                           self.starts[found[hit]], self.lengths[found[hit]])
        found[hit[~right]] = -1
        if self.twins:
            shared = np.flatnonzero(np.isin(terms.hashes[spans], self.twin_hashes))
            found[shared] = [self.twins.get(t, -1) for t in terms.spelled(spans[shared])]
        return found
