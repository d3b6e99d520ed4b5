"""Words of many texts at once, as numpy arrays.

Texts are laid end to end as bytes, and every word gets a 64-bit hash in a few
passes over that array. Tokenisers then work once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

SLICE_CHARS = 1_500_000
_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
PLACE_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of texts that hold at most ``limit`` characters together, or one text that alone holds more."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield texts[start:i]
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield texts[start:]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(codes: np.ndarray, starts: np.ndarray, byte_value: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """One hash for each span of ``codes`` from one start to the next; the first start is 0."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    weights = np.multiply.accumulate(np.full(int(lengths.max()), PLACE_STEP, np.uint64))
    return mix(np.add.reduceat(byte_value[codes] * weights[place], starts))


class SpacedWords:
    """The words of some texts, each with the single space before it; a text's first word gets one too."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode() for t in texts]
        self.text = b"".join([b" " + t for t in encoded])
        self.codes = np.frombuffer(self.text, np.uint8)
        self.starts = np.flatnonzero(self.codes == 32)
        begins = np.cumsum([0] + [len(t) + 1 for t in encoded])
        self.ends = np.append(self.starts[1:], len(self.codes))
        self.first = np.searchsorted(self.starts, begins)  # number of each text's first word, and of all words

    def join_spaces(self) -> None:
        """Let spaces in a row belong to the word after them, for vocabularies whose pieces may begin with several."""
        joined = np.append(False, (self.ends - self.starts == 1)[:-1])
        joined[self.first[:-1]] = False
        self.first = self.first - np.append(0, np.cumsum(joined))[self.first]
        self.starts = self.starts[~joined]
        self.ends = np.append(self.starts[1:], len(self.codes))

    def spelled(self, words: np.ndarray, skip: int = 0) -> list[str]:
        """Some words as text, without their first ``skip`` bytes."""
        return [self.text[a + skip:b].decode() for a, b in zip(self.starts[words], self.ends[words], strict=True)]


class WordTable:
    """Row numbers for word hashes, in the order in which words were first met."""

    def __init__(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def rows_of(self, hashes: np.ndarray, learn: Callable[[np.ndarray], None]) -> np.ndarray:
        """The row of each hash. ``learn`` gets one position in ``hashes`` for each new word, and adds their rows."""
        unique, position, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == unique[inside]
        rows = np.empty(len(unique), np.int64)
        rows[known] = self.rows[at[known]]
        if not known.all():
            learn(position[~known])
            rows[~known] = len(self.keys) + np.arange(np.count_nonzero(~known))
            self.rows = np.insert(self.rows, at[~known], rows[~known])
            self.keys = np.insert(self.keys, at[~known], unique[~known])
        return rows[inverse]
