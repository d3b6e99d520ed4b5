"""Suggested spellings against comparing every pair of labels."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from ballotflow.jobs.source_jobs import candidate_columns, suggest_alias_overrides
from by_hand import WS, alias_index, kept_returns, kept_slates, presidential_labels, table


def fold(label: str) -> str:
    plain = unicodedata.normalize("NFD", label.upper().replace("_", " "))
    return "".join(c for c in plain if not unicodedata.combining(c)).strip(WS)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(unknown: list[tuple], known: list[tuple]) -> list[tuple]:
    found = []
    for area, label in unknown:
        pairs = [(distance(fold(label), fold(k)), k, max(len(fold(label)), len(fold(k)))) for a, k in known if a == area]
        near = [(d, k) for d, k, longer in pairs if 4 * d <= longer]
        found += [(area, label, min(near)[1], min(near)[0])] if near else []
    return found


def labels_by_area(folder: str) -> dict[str, set]:
    labels = defaultdict(set)
    for e, _, _ in kept_returns(folder):
        labels["presidential"].update(label for _, label in presidential_labels(e))
    for e, slates, _ in kept_slates(folder):
        labels[e["file_name"].split("/")[0]].update(name.upper() for name in slates)
    return labels


def test_suggestions_for_the_labels_of_all_sources(spark, small):
    keys = alias_index(small, overrides=False)
    labels = [(area, x) for area, found in labels_by_area(small).items() for x in found]
    unknown, known = [x for x in labels if x[1] not in keys], [x for x in labels if x[1] in keys]
    aliases = {r["alias"] for r in table(small, "alias_overrides")}
    want = [(area, label, best, keys[best], d, label in aliases) for area, label, best, d in closest(unknown, known)]
    got = [tuple(r) for r in suggest_alias_overrides(spark, small).collect()]
    assert want and sorted(got) == sorted(want)


def test_candidate_columns(spark, small):
    keys = alias_index(small)
    want = []
    for e, _, _ in kept_returns(small):
        want += [(e["entry_id"], n, h, label, keys.get(label) is not None) for n, (h, label) in enumerate(presidential_labels(e), 1)]
    for e, slates, _ in kept_slates(small):
        want += [(e["entry_id"], n, name, name.upper(), keys.get(name.upper()) is not None) for n, name in enumerate(slates, 1)]
    assert sorted(map(tuple, candidate_columns(spark, small).collect())) == sorted(want)
