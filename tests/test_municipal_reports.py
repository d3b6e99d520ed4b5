"""Reports on municipal result files against plain Python, on the smallest tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import duckdb
import pytest

from ballotflow.jobs import municipal_jobs
from by_hand import ROOT, WS, alias_index, kept_lines, municipal_facts, number, table, whole


def municipal_station_votes(folder):
    ids = alias_index(folder)
    return [(e["entry_id"], ln, (v[0] or "").split(" - ")[0] if v[0] is not None else None, name, name.upper(), ids.get(name.upper()),
             whole(v[i]), e["year"], e["round"])
            for e, _, _, snake, kept in kept_lines(folder) for ln, v in kept for i, name in enumerate(snake) if i >= 7]


def allow_list_gaps(folder):
    return [(e["entry_id"], a) for e, _, _, snake, _ in kept_lines(folder) for a in set(e["allow_list"]) if a not in snake]


def polls(folder):
    """Kept lines by commune, year and round, each with its header."""
    found = defaultdict(list)
    for e, header, names, _, kept in kept_lines(folder):
        found[e["file_name"].split("/")[0], e["year"], e["round"]] += [(header, names, v) for _, v in kept]
    return found


def value(names, v, name):
    return whole(v[names.index(name)]) if name in names else None


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def municipal_turnout(folder):
    result = []
    for poll, found in polls(folder).items():
        pairs = [(value(n, v, "inscrits"), value(n, v, "votants")) for _, n, v in found]
        both = [(i, v) for i, v in pairs if i is not None and v is not None]
        registered = sum(i for i, _ in both)
        result.append((*poll, total(i for i, _ in pairs), total(v for _, v in pairs), sum(v for _, v in both) / registered if registered else None))
    return result


def slates(folder):
    found = defaultdict(list)
    for poll, rows in polls(folder).items():
        for header, names, v in rows:
            for i in range(7, len(header)):
                if names[i] != "total" and not names[i].startswith("total_"):
                    found[(*poll, header[i].strip(WS).upper())].append(whole(v[i]))
    return found


def municipal_commune_totals(folder):
    return [(*key, total(votes), len(votes)) for key, votes in slates(folder).items()]


def first_round_majority(folder):
    leaders = {}
    for (commune, year, num_tour, slate), votes in slates(folder).items():
        if num_tour == 1:
            leaders[commune, year] = min(leaders.get((commune, year), (1, "")), (-(total(votes) or 0), slate))
    valid = {(c, y): total(value(n, v, "exprimés") for _, n, v in found) or 0 for (c, y, r), found in polls(folder).items() if r == 1}
    return [(*key, slate, -n, valid[key], -2 * n > valid[key]) for key, (n, slate) in leaders.items()]


def station_renames(folder):
    names = {}
    for e, _, _, _, kept in kept_lines(folder):
        first = names[e["file_name"], e["year"], e["round"]] = {}
        for _, v in kept:
            if " - " in (v[0] or ""):
                first.setdefault(*v[0].split(" - ", 1))
    return [(file, year, code, name, later[code]) for (file, year, num_tour), first in names.items() if num_tour == 1
            for later in [names.get((file.replace("-1-tour-", "-2-tour-"), year, 2), {})]
            for code, name in first.items() if code in later and later[code] != name]


def late_publications(folder):
    times = dict(duckdb.sql(f"select path, modificationTime::timestamp from '{folder}/raw_files.parquet'").fetchall())
    found = defaultdict(list)
    for e in table(folder, "file_manifest"):
        if e["election"] == "municipal" and ROOT + e["file_name"] in times:
            found[e["year"], e["round"]].append(times[ROOT + e["file_name"]])
    return [(*key, len(t), sum(x > min(t) + timedelta(days=60) for x in t), min(t), max(t)) for key, t in found.items()]


def rejected_municipal_counts(folder):
    """Resolved, allow-listed cells that hold something else than a whole number."""
    ids = alias_index(folder)
    return [(e["entry_id"], ln, a, ids[a.upper()], "invalid" if number(v[snake.index(a)]) is None else "fraction")
            for e, _, _, snake, kept in kept_lines(folder) for a in set(e["allow_list"]) if a in snake and ids.get(a.upper()) is not None
            for ln, v in kept if v[snake.index(a)] is not None and whole(v[snake.index(a)]) is None]


REPORTS = [(getattr(municipal_jobs, f.__name__), f) for f in (
    municipal_station_votes, allow_list_gaps, municipal_turnout, municipal_commune_totals, first_round_majority, station_renames,
    late_publications, rejected_municipal_counts)]


@pytest.mark.parametrize("job, reference", REPORTS, ids=lambda f: f.__name__)
def test_report(spark, small, job, reference):
    assert sorted(map(tuple, job(spark, small).collect()), key=str) == sorted(reference(small), key=str)


@pytest.mark.parametrize("year", [2026, 1999])
def test_an_appended_year_continues_the_ids(spark, small, year):
    rows = sorted(map(tuple, municipal_jobs.append_municipal_year(spark, small, year).collect()))
    facts = municipal_facts(small)
    before, added = [f for f in facts if f[4] != year], [f for f in facts if f[4] == year]
    assert [r[0] for r in rows] == list(range(1, len(facts) + 1))
    assert [r[1:] for r in rows] == before + added
    assert Counter(r[5] for r in rows)[year] == len(added)
