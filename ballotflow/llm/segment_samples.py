"""Sampled segmentations of texts over a sentencepiece vocabulary, without replacement.

All segmentations of a text form a lattice. The search keeps sets of segmentations
that agree up to some piece, each with a Gumbel-perturbed log probability: the
score of its best member. Taking the best set, drawing its best member and
splitting the rest where it first differs yields distinct segmentations in the
order of their scores, as if all of them had been perturbed and sorted.

Pieces never reach over a space into the word before, so the lattice of a text is a
chain of word lattices. Those are built once per distinct word, and many texts
draw from them at the same time. Random numbers follow from the row's key alone.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.llm.words import SpacedWords, WordTable, hash_spans, mix, slices

SPACE = "▁"
KEPT_WORDS = 350_000
NEGLIGIBLE = 60.0  # sets of segmentations with a smaller log probability than its negative can't come next
STREAM = np.uint64(0xD1342543DE82EF95)


def uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Numbers in (0, 1) that follow from ``keys`` and the number of the stream."""
    shift = np.array([stream + 1], np.uint64) * STREAM
    return ((mix(keys + shift) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


class Segmenter:
    """Word lattices over the vocabulary of ``model_file``, and the codec between texts and ids.

    The model ranks its pieces but gives no probabilities, so a piece of rank r is taken to have a
    probability in proportion to 1 / (r + 10); ``smoothing`` below 1 flattens the distribution.
    """

    def __init__(self, model_file: str, smoothing: float):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = sp.get_piece_size()
        plain = [i for i in range(self.size) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))]
        weight = 1 / (np.arange(len(plain)) + 10.0)
        by_rank = sorted(plain, key=lambda i: -sp.get_score(i))
        self.score = np.zeros(self.size)
        self.score[by_rank] = smoothing * np.log(weight / weight.sum())
        self.lowest = float(self.score.min())
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.score[self.byte_ids] = self.lowest
        self.spelling = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size)]
        for b, i in enumerate(self.byte_ids):
            self.spelling[i] = bytes([b])
        # The vocabulary as a tree: (state, character) leads to the next state, which may complete a piece.
        states, piece, steps = {"": 0}, [-1], {}
        for i in plain:
            text = sp.id_to_piece(i)
            for end in range(1, len(text) + 1):
                if text[:end] not in states:
                    states[text[:end]] = len(piece)
                    piece.append(-1)
                    steps[states[text[:end - 1]] << 21 | ord(text[end - 1])] = states[text[:end]]
            piece[states[text]] = i
        self.piece_of_state = np.array(piece)
        self.step_keys = np.array(sorted(steps), np.int64)
        self.step_to = np.array([steps[k] for k in self.step_keys.tolist()], np.int64)
        self.forget()

    def forget(self) -> None:
        """Empty the lattices. Arcs are in the order of their end node; ``reach`` is that node plus their summed probability."""
        self.table = WordTable()
        self.begin = self.end = np.empty(0, np.int64)
        self.reach, self.log_p = np.empty(0), np.empty(0, np.float32)
        self.source = self.piece = np.empty(0, np.int32)

    def arcs(self, codes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First character, length and piece of every piece found in some words."""
        ends = np.searchsorted(word, word, side="right")
        at, state, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        found = []
        while len(at):
            key = state << 21 | codes[at + length]
            step = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
            known = self.step_keys[step] == key
            at, state, length = at[known], self.step_to[step[known]], length + 1
            piece = self.piece_of_state[state]
            found.append((at[piece >= 0], np.full(np.count_nonzero(piece >= 0), length), piece[piece >= 0]))
            inside = at + length < ends[at]
            at, state = at[inside], state[inside]
        start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        bare = np.ones(len(codes), bool)
        bare[start[length == 1]] = False
        bare = np.flatnonzero(bare)  # characters without a piece are spelled in bytes
        spelled = np.where(codes[bare] < 128, self.byte_ids[codes[bare] % 128], self.size + codes[bare])
        return (np.append(start, bare), np.append(length, np.ones(len(bare), np.int64)), np.append(piece, spelled))

    def learn(self, words: list[str]) -> None:
        """Add the lattices of new words, spaces in front included."""
        codes = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        start, length, piece = self.arcs(codes, word)
        score = np.where(piece < self.size, self.score[np.minimum(piece, self.size - 1)], 3 * self.lowest)
        begin = np.cumsum(sizes + 1) - sizes - 1
        source = start + word[start]  # one more node than characters in each word
        target = source + length
        place = target - begin[word[start]]
        order = np.lexsort((target, place))
        source, target, piece, score, place = source[order], target[order], piece[order], score[order], place[order]
        forward = np.zeros(len(codes) + len(words))
        levels = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])), len(place))
        for a, b in zip(levels, levels[1:], strict=False):
            nodes = np.flatnonzero(np.append(True, target[a + 1:b] != target[a:b - 1]))
            forward[target[a:b][nodes]] = np.logaddexp.reduceat(forward[source[a:b]] + score[a:b], nodes)
        order = np.argsort(target, kind="stable")
        source, target, piece, score = source[order], target[order], piece[order], score[order]
        log_p = np.minimum(forward[source] + score - forward[target], 0)
        summed = np.cumsum(np.exp(log_p))
        nodes = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        per_node = np.diff(np.append(nodes, len(target)))
        summed -= np.repeat(np.append(0, summed)[nodes], per_node)
        summed[np.append(nodes[1:], len(target)) - 1] = 1
        base = int(self.end[-1]) + 1 if len(self.end) else 0
        self.begin, self.end = np.append(self.begin, base + begin), np.append(self.end, base + begin + sizes)
        self.reach = np.append(self.reach, base + target - 1 + np.minimum(summed, 1))
        self.log_p = np.append(self.log_p, log_p.astype(np.float32))
        self.source = np.append(self.source, (base + source).astype(np.int32))
        self.piece = np.append(self.piece, piece.astype(np.int32))

    def draw(self, rows: np.ndarray, keys: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation per word, as arcs from its end to its begin, and how many arcs each has."""
        live, taken = np.argsort(rows), []  # neighbours in the lattices are looked up together
        node = self.end[rows[live]]
        while len(live):
            arc = np.searchsorted(self.reach, node - 1 + uniform(keys[live], 64 * sample + len(taken)), side="left")
            taken.append((live, arc))
            node = self.source[arc].astype(np.int64)
            more = node > self.begin[rows[live]]
            live, node = live[more], node[more]
        count = np.zeros(len(rows), np.int64)
        for at, _ in taken:
            count[at] += 1
        first, out = np.cumsum(count) - count, np.empty(int(count.sum()), np.int64)
        for step, (at, arc) in enumerate(taken):
            out[first[at] + step] = arc
        return out, count

    def redraw(self, arc: int, barred: list[int], begin: int, key: np.uint64, stream: int) -> list[int]:
        """Replace ``arc`` by another one into its node that isn't ``barred``, and go on to the word's begin."""
        node = int(np.ceil(self.reach[arc])) - 1
        low, high = np.searchsorted(self.reach, [node, node + 1], side="right")
        free = [a for a in range(low, high) if a not in barred]
        weight = np.cumsum(np.exp(self.log_p[free].astype(np.float64)))
        path = [free[min(int(np.searchsorted(weight, weight[-1] * uniform(key, stream)[0])), len(free) - 1)]]
        while (at := int(self.source[path[-1]])) > begin:
            path.append(int(np.searchsorted(self.reach, at - 1 + uniform(key, stream + len(path))[0], side="left")))
        return path

    def arcs_into(self, arc: int) -> int:
        """How many arcs end where ``arc`` does."""
        node = int(np.ceil(self.reach[arc])) - 1
        low, high = np.searchsorted(self.reach, [node, node + 1], side="right")
        return int(high - low)

    def ids(self, arcs: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Ids in the order of the text, for arcs that run backwards within each word."""
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        ends = np.append(starts[1:], len(word))
        turned = np.repeat(starts + ends - 1, ends - starts) - np.arange(len(word))
        ids = self.piece[arcs[turned]]
        if ids.max() >= self.size:
            ids = np.concatenate([self.byte_ids[list(chr(i - self.size).encode())] if i >= self.size else [i] for i in ids.tolist()])
        return ids.astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was segmented into ``ids``; byte sequences that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode(errors="replace")[1:]

    def sample(self, texts: list[str], keys: np.ndarray, k: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """Per text up to ``k`` distinct segmentations, as ids, log probability and probability of being among the ``k``."""
        done = 0
        for part in slices(texts):
            if len(self.table) > KEPT_WORDS:
                self.forget()
            words = SpacedWords([t.replace(SPACE, " ") for t in part])
            words.join_spaces()
            rows = self.table.rows_of(hash_spans(words.codes, words.starts), lambda new, w=words: self.learn(w.spelled(new)))
            n_words = np.diff(words.first)
            text_keys = mix(keys[done:done + len(part)])
            word_keys = np.repeat(text_keys, n_words) + (np.arange(len(rows)) - np.repeat(words.first[:-1], n_words)).astype(np.uint64)
            word_keys = mix(word_keys)
            draws = []
            for s in range(k):
                arcs, count = self.draw(rows, word_keys, s)
                draws.append((arcs, np.append(0, np.cumsum(count)), np.repeat(np.arange(len(rows)), count)))
            for i, text in enumerate(part):
                span = slice(words.first[i], words.first[i + 1])
                yield self.search(span, rows, word_keys, text_keys[i], draws, k) if text else [(np.empty(0, np.int32), 0.0, 1.0)]
            done += len(part)

    def search(self, span: slice, rows: np.ndarray, word_keys: np.ndarray, key: np.uint64, draws: list, k: int) -> list:
        """Split the segmentations of one text best-first, taking every set's own best member from ``draws``."""
        top = float(-np.log(-np.log(uniform(key, 1)[0])))  # all segmentations together have log probability 0
        waiting: list[tuple] = [(-top, 0, None, None, 0, [])]
        found, scores = [], []
        for s in range(k):
            if not waiting:
                break
            score, _, arcs, word, at, barred = heapq.heappop(waiting)
            fresh, ends, owner = draws[s]
            if arcs is None:
                arcs, word = fresh[ends[span.start]:ends[span.stop]], owner[ends[span.start]:ends[span.stop]]
            else:
                w = int(word[at])
                turn = self.redraw(int(arcs[at]), barred, int(self.begin[rows[w]]), word_keys[w], 1 << 20 | s << 12)
                rest = slice(ends[w + 1], ends[span.stop])
                arcs = np.concatenate([arcs[:at], turn, fresh[rest]])
                word = np.concatenate([word[:at], np.full(len(turn), w), owner[rest]])
            log_p = self.log_p[arcs].astype(np.float64)
            before = np.cumsum(log_p) - log_p
            found.append((self.ids(arcs, word), float(before[-1] + log_p[-1])))
            # The rest of the set falls into parts that first differ at one piece; each part's best stays below this one's.
            near = log_p[at:max(int(np.searchsorted(-before, NEGLIGIBLE)), at + 1)]
            left = 1 - np.exp(near)
            left[near > -1e-6] = 0
            taken = [*barred, int(arcs[at])]
            left[0] = 0 if len(taken) >= self.arcs_into(int(arcs[at])) else max(1 - np.exp(self.log_p[taken].astype(np.float64)).sum(), 1e-9)
            open_at = np.flatnonzero(left > 0)
            if len(open_at):
                size = before[at + open_at] + np.log(left[open_at])
                noise = -np.log(uniform(key + (open_at + at).astype(np.uint64), 1000 + s))
                best = -np.logaddexp(score, np.log(noise) - size)
                for j in np.argsort(-best, kind="stable")[:k + 1 - s].tolist():
                    place = at + int(open_at[j])
                    heapq.heappush(waiting, (-float(best[j]), s * len(rows) + j + 1, arcs, word, place,
                                             taken if place == at else [int(arcs[place])]))
            scores.append(-score)
        limit = -waiting[0][0] if waiting else -np.inf
        return [(ids, log_p, float(-np.expm1(-np.exp(min(log_p - limit, 700.0))))) for ids, log_p in found]


@functools.lru_cache(maxsize=2)
def segmenter(model_file: str, smoothing: float) -> Segmenter:
    """One segmenter per Python worker, so that its lattices serve later tasks too."""
    return Segmenter(model_file, smoothing)


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, smoothing: float = 0.5) -> DataFrame:
    """Up to ``k`` distinct segmentations per document: doc_id, sample (from 1), ids, n_tokens, log_prob, inclusion, decodes.

    ``inclusion`` is the probability that the segmentation is among the ``k`` drawn, given where the
    next one scored; dividing by it corrects sums over samples. ``decodes`` tells whether the ids give the
    text back. Samples depend on ``doc_id`` and the text alone, so repeated rows get the same ones. An empty or
    null text has one segmentation, without ids. Other columns are ignored.
    """
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = segmenter(model_file, smoothing)
        columns = ["doc_id", "sample", "ids", "n_tokens", "log_prob", "inclusion", "decodes"]
        for batch in batches:
            texts, rows, size = batch["text"].tolist(), [], 0
            keys = batch["key"].to_numpy().astype(np.uint64)
            for doc_id, text, found in zip(batch["doc_id"], texts, own.sample(texts, keys, k), strict=True):
                for s, (ids, log_p, inclusion) in enumerate(found):
                    rows.append((doc_id, s + 1, ids, len(ids), log_p, inclusion, own.decode(ids) == text.replace(SPACE, " ")))
                    size += len(ids)
                if size > 2_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("key")).mapInPandas(
        sample, f"doc_id {kind}, sample int, ids array<int>, n_tokens long, log_prob double, inclusion double, decodes boolean")
