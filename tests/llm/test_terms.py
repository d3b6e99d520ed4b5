"""Source comparison and lexical search against plain Python, on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ballotflow.llm import lexical_search, source_divergence, terms

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SOURCE_COLUMNS = "doc_id long, text string, lang string, source string, value int, item string"  # two names clash


def words(pattern: re.Pattern, text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in pattern.findall(text or "")]


@pytest.fixture(scope="module")
def sourced(odd_texts, prose) -> list[tuple]:
    """Odd and invented texts under a few languages and sources, one of each missing, one source without terms."""
    rng = random.Random(8)
    rows = [(i, t, rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "é", None]), 1, "x") for i, t, *_ in odd_texts]
    rows += [(100 + i, " ".join(rng.choices(t.split()[:40], k=60)), rng.choice(["en", "fr"]), rng.choice("aabc"), 1, "x")
             for i, t in enumerate(prose * 3)]
    return [*rows, (900, "12 34", "en", "digits", 1, "x"), (901, "alone", "xx", "a", 1, "x"), (902, None, "xx", "b", 1, "x")]


def test_a_perfect_hash_finds_its_terms_only():
    known = sorted({f"w{i * i}é".encode() for i in range(5000)})
    table = terms.TermTable(known)
    text = terms.Terms([b" ".join(known), b"other W4\xc3\xa9 w5\xc3\xa9"], terms.LETTERS_AND_DIGITS)
    slots = table.find(text, np.arange(len(text.starts)))
    assert sorted(slots[:5000]) == list(range(5000))
    assert [table.terms[s] for s in slots[:5000]] == known
    assert [s >= 0 for s in slots[5000:]] == [False, True, False]


def test_terms_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(terms, "hash_spans", lambda codes, starts: codes[starts].astype(np.uint64))  # first byte only
    text = terms.Terms([b"apple avocado banana apple", b"avocado b"], terms.LETTERS)
    number, first = text.numbered()
    spelled = text.spelled(first)
    assert [spelled[n] for n in number] == [b"apple", b"avocado", b"banana", b"apple", b"avocado", b"b"]
    table = terms.TermTable([b"apple", b"avocado", b"cherry"])
    slots = table.find(text, np.arange(6))
    spans, documents = text.holders()
    assert dict(zip(text.spelled(spans), documents.tolist())) == {b"apple": 1, b"avocado": 2, b"banana": 1, b"b": 1}
    assert [table.terms[s] if s >= 0 else None for s in slots] == [b"apple", b"avocado", None, b"apple", b"avocado", None]


def test_long_terms_are_compared_to_their_end():
    text = terms.Terms([b"x" * 500 + b"y " + b"x" * 501, b"x" * 500 + b"y"], terms.LETTERS)
    mates = np.array([2, 0, 1])
    same = terms.same_spans(text.codes, text.starts, text.lengths, text.codes, text.starts[mates], text.lengths[mates])
    assert same.tolist() == [True, False, False]


def compared(rows: list[tuple], least: int, k: int) -> list[tuple]:
    """The audit by hand, one language, source and term at a time."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = words(LETTERS, text)
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    result = []
    for lang, held in holders.items():
        kept = sorted(t for t, n in held.items() if n >= least)

        def share(n: int, total: int, v: int = len(kept)) -> int:
            return 1 + 1_000_000_000 * (n + 1) // (total + v)

        p = {s: {t: share(c[t], sum(c[u] for u in kept)) for t in kept} for (g, s), c in counts.items() if g == lang}
        all_counts = sum((c for (g, _), c in counts.items() if g == lang), Counter())
        q = {t: share(all_counts[t], sum(all_counts[u] for u in kept)) for t in kept}
        for s in p:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in p if o != s]
            typical = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:k])):
                result += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return result


@pytest.mark.parametrize("shard_terms, wave_bytes", [(8192, 1 << 27), (20, 1 << 14)])
def test_sources_are_compared_exactly(spark, sourced, shard_terms, wave_bytes):
    docs = spark.createDataFrame(sourced, SOURCE_COLUMNS).repartition(3)
    got = source_divergence.audit_sources(docs, k=15, shard_terms=shard_terms, wave_bytes=wave_bytes)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(compared(sourced, 3, 15))


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 7, 3_000_000_000_000]), 4_000_000_000_001
    assert source_divergence.shares(counts, np.int64(total)).tolist() == [1 + 1_000_000_000 * (n + 1) // total for n in counts.tolist()]


def test_no_documents_give_no_sources(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SOURCE_COLUMNS)).count() == 0


def ranked(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """The search by hand, one item and document at a time."""
    found = [(r[0], Counter(words(LETTERS_AND_DIGITS, r[1]))) for r in rows]
    documents, all_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holders = Counter(t for _, c in found for t in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, c in found:
            m = 25 + 75 * sum(c.values()) * documents // max(all_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in words(LETTERS_AND_DIGITS, text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return result


@pytest.mark.parametrize("wave_bytes", [1 << 25, 2000])
def test_search_equals_scoring_by_hand(spark, frame, odd_texts, prose, wave_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 100)
    rows = [*odd_texts, *[(100 + i, t, None, None) for i, t in enumerate(prose)], (None, prose[0], None, None)]
    items = [(i, " ".join(t.split()[5:40]).upper()) for i, t in enumerate(prose)] + [(90, "two three three"), (91, ""), (92, "no such words")]
    table = spark.createDataFrame([*items, items[3], (93, None)], "item_id long, text string")
    got = lexical_search.rank_documents(frame(rows).repartition(3), table, k=4, wave_bytes=wave_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(ranked(rows, items, 4), key=str)


def test_very_frequent_item_terms_stay_exact(spark, frame):
    rows, items = [(1, "a b", None, None), (2, "a a c", None, None), (3, "d", None, None)], [(0, "a " * 900_001 + "b")]
    got = lexical_search.rank_documents(frame(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranked(rows, items, 10)


def test_search_without_documents_or_items(spark, frame):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(frame([]), items).count() == 0
    assert lexical_search.rank_documents(frame([(1, "a", None, None)]), items.limit(0)).count() == 0
