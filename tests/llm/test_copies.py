"""Near copies, fingerprints and license notices against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from ballotflow.llm import fingerprints, jaccard_join, license_scan


def shingles(text: str | None) -> set[tuple]:
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def edited(text: str, rng: random.Random, share: float) -> str:
    words = text.split(" ")
    for _ in range(int(share * len(words))):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def brute_force_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """doc_id -> size of its shingle set and the smallest id it is linked with."""
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}

    def root(i: int) -> int:
        return i if group[i] == i else root(group[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_groups_equal_brute_force(frame, odd_texts, prose):
    """Copies with few and many changes, chains of copies, many copies of one text, and a passage that many texts share."""
    rng = random.Random(3)
    texts = prose[:25] + [edited(t, rng, share) for t in prose[:12] for share in (0.01, 0.03, 0.05, 0.05, 0.08)]
    texts += [edited(edited(t, rng, 0.03), rng, 0.03) for t in texts[25:60]]
    texts += [edited(prose[20], rng, share) for share in (0.02, 0.04, 0.05, 0.06) for _ in range(12)]
    texts += [" ".join(prose[30].split(" ")[:40]) + f" then {i} and {i % 7} more" for i in range(40)] + prose[:5]
    rows = odd_texts[:13] + [(100 + 3 * i, t, None, None) for i, t in enumerate(texts)]
    wanted = brute_force_groups(rows)
    got = jaccard_join.group_documents(frame(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted
    assert len(got) == len(rows)
    kept = jaccard_join.keep_one_per_group(frame(rows))
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in wanted.items() if group == i}
    assert kept.columns == ["doc_id", "text", "spans", "width"]


def test_large_groups_that_only_their_edges_link(frame, prose, monkeypatch):
    """Texts that change bit by bit: ends of a chain share little, and some chains break where one step is too long."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 7)
    rows, rng = [], random.Random(8)
    for chain in range(4):
        old, new = (" ".join(prose[k:k + 3]).split(" ")[:200] for k in (6 * chain, 6 * chain + 3))
        steps = [s for s in range(0, 200, 3) if chain % 2 == 0 or not 80 < s < 80 + 12 * chain]
        rows += [(i, " ".join(new[:s] + old[s:]), None, None) for i, s in zip(rng.sample(range(1000 * chain, 1000 * chain + 900), len(steps)), steps, strict=True)]
    wanted = brute_force_groups(rows)
    assert 4 < len({group for _, group in wanted.values()}) < 10
    got = jaccard_join.group_documents(frame(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted


def test_groups_of_an_empty_table(frame):
    assert jaccard_join.group_documents(frame([])).count() == 0


def test_fingerprints_estimate_likeness(frame, odd_texts, prose):
    rows = odd_texts[:13] + [(100 + i, t, None, None) for i, t in enumerate(prose)]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(frame(rows)).collect()}
    ordered = sorted(rows, key=lambda r: -r[0])
    for (i, text, *_), (_, after, *_) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, after, row = text or "", after or "", got[i]
        cut = len(text) // 3
        changed = text[:len(text) - cut] + after[:cut]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        if i >= 100:
            a, b = shingles(text), shingles(changed)
            assert abs(row.near_edited - len(a & b) / len(a | b)) < 0.2
            assert abs(row.distinct_shingles - len(a)) <= 0.4 * len(a)
    assert got[9].fingerprint == got[10].fingerprint


def test_merged_parts_equal_the_whole(spark):
    table = spark.range(1).selectExpr("transform(sequence(1, 400), x -> xxhash64(x)) AS a", "transform(sequence(200, 900), x -> xxhash64(x)) AS b")
    small = table.selectExpr("slice(sort_array(a), 1, 128) AS a", "slice(sort_array(b), 1, 128) AS b", "slice(sort_array(array_union(a, b)), 1, 128) AS whole")
    row = small.select(fingerprints.merged(small.a, small.b) == small.whole, fingerprints.resemblance(small.a, small.b),
                       fingerprints.containment(small.a, small.b)).first()
    assert row[0] and abs(row[1] - 201 / 900) < 0.12 and abs(row[2] - 201 / 400) < 0.25


def test_license_notices(frame, odd_texts, prose):
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = odd_texts + [(100, prose[0] + " " + notice + " " + prose[1], None, None), (101, notice.upper(), None, None),
                        (102, "licensed under " + prose[2], None, None), (103, "Released*** under%%% the MIT License.", None, None)]
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(frame(rows)).collect()}
    assert got == {(100, "GPL-3.0"), (101, "GPL-3.0"), (103, "MIT")}


def test_short_notices_within_texts_are_all_found(frame, prose):
    words = " ".join(prose).split(" ")
    rows = [(i, " ".join([*words[i:i + 20 + i % 8], "Released under the MIT License.", *words[i + 30:i + 60]]), None, None) for i in range(5000)]
    assert license_scan.find_licenses(frame(rows)).filter("license = 'MIT'").count() == len(rows)


def test_gnu_notices_are_told_apart(frame, prose):
    header = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software "
              "Foundation, either version {} of the License, or (at your option) any later version. See the GNU {} Public License for details.")
    notices = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
               "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
    texts = {name: header.format(words, version, words) for name, (words, version) in notices.items()}
    wanted = [({name}, text) for name, text in texts.items()]
    wanted += [({"GPL-2.0", "LGPL-3.0"}, texts["GPL-2.0"] + " " + texts["LGPL-3.0"]),
               ({"GPL-2.0"}, "This work is licensed under the GNU General Public License, version 2."),
               ({"GPL-3.0"}, "This work is licensed under the GNU General Public License v3."),
               ({"GPL"}, "This work is licensed under the GNU General Public License.")]
    wanted += [({name}, text) for name, text in license_scan.TEMPLATES]
    rows = [(100 * i + shift, " ".join([*prose[i % 40].split(" ")[:shift], text, prose[i % 39]]), None, None)
            for i, (_, text) in enumerate(wanted) for shift in range(0, 30, 3)]
    got = {i: set() for i, *_ in rows}
    for r in license_scan.find_licenses(frame(rows)).collect():
        got[r.doc_id].add(r.license)
    assert got == {i: wanted[i // 100][0] for i in got}


def test_one_row_is_kept_of_a_repeated_document(frame, prose):
    rows = [(1, prose[0], "a", 1), (1, prose[0], "a", 1), (2, prose[0], "b", 2), (3, prose[1], "c", 3), (4, None, "d", 4)]
    kept = jaccard_join.keep_one_per_group(frame(rows))
    assert sorted((r.doc_id, r.spans, r.width) for r in kept.collect()) == [(1, "a", 1), (3, "c", 3), (4, "d", 4)]
