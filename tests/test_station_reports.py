"""Reports on presidential station lines against plain Python, on the smallest tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ballotflow.jobs import dimension_jobs, presidential_jobs, source_jobs
from ballotflow.plans import presidential
from by_hand import (alias_index, candidates, kept_returns, kept_slates, loads, municipal_facts, nn, number, parties,
                     presidential_facts, presidential_labels, table)


def ratio(a, b):
    return None if a is None or not b else a / b


class Line:
    """One kept station line: its fields by header name, and the votes of each candidate."""

    def __init__(self, entry: dict, fields: dict, row: dict, ids: dict):
        self.source, self.line, self.year, self.round = entry["file_name"], row["line_no"], entry["year"], entry["round"]
        self.fields = {h: row[c] for h, c in fields.items()}
        self.station, self.place = self.fields.get(entry["station_column"]), self.fields.get("circonscription")
        cells = [(ids[label], self.fields[h]) for h, label in presidential_labels(entry) if ids.get(label) is not None and loads(self.fields[h])]
        self.known = {c for c, _ in cells}
        self.votes = Counter()
        for c, n in cells:
            if n is not None:
                self.votes[c] += n

    def get(self, name: str):
        return self.fields.get(name)


def lines(folder: str) -> list[Line]:
    ids = alias_index(folder)
    return [Line(e, fields, r, ids) for e, fields, kept in kept_returns(folder) for r in kept]


def grouped(rows, key) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def station_turnout(folder):
    return [(x.source, x.line, x.station, x.get("inscrits"), ratio(x.get("votants_urne"), x.get("inscrits")),
             ratio(x.get("blancs"), x.get("votants_urne")), ratio(x.get("nuls"), x.get("votants_urne"))) for x in lines(folder)]


def turnout_by_constituency(folder):
    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    result = []
    for (source, place), found in grouped(lines(folder), lambda x: (x.source, x.place)).items():
        pairs = [(x.get("votants_urne"), x.get("inscrits")) for x in found]
        both = [(v, i) for v, i in pairs if v is not None and i is not None]
        result.append((source, place, len({x.station for x in found} - {None}), total(i for _, i in pairs), total(v for v, _ in pairs),
                       ratio(total(v for v, _ in both), total(i for _, i in both))))
    return result


def station_winners(folder):
    result = []
    for x in lines(folder):
        order = sorted((-n, c) for c, n in x.votes.items())
        if order:
            result.append((x.source, x.line, x.station, order[0][1], -order[0][0], -order[0][0] + (order[1][0] if len(order) > 1 else 0)))
    return result


def constituency_rankings(folder):
    result = []
    for (source, place), found in grouped(lines(folder), lambda x: (x.source, x.place)).items():
        votes = {c: sum(x.votes[c] for x in found) if any(c in x.votes for x in found) else None for x in found for c in x.known}
        total = sum(v for v in votes.values() if v is not None)
        result += [(source, place, c, v, 1 + sum((w or 0) > (v or 0) for w in votes.values()), ratio(v, total)) for c, v in votes.items()]
    return result


def shares(folder):
    return [(x, c, n / x.get("exprimes")) for x in lines(folder) if x.get("exprimes") for c, n in x.votes.items()]


def candidate_top_stations(folder):
    result = []
    for (source, c), found in grouped(shares(folder), lambda s: (s[0].source, s[1])).items():
        best = sorted(found, key=lambda s: (-s[2], s[0].station is None, s[0].station, s[0].line))[:10]
        result += [(source, c, rank, x.station, x.line, share) for rank, (x, _, share) in enumerate(best, 1)]
    return result


def round_swing(folder):
    first = {}
    for x in sorted(lines(folder), key=lambda x: x.line):
        first.setdefault((x.year, x.round, x.station), x.line)
    share = {(x.year, x.station, c, x.round): s for x, c, s in shares(folder)
             if x.station is not None and first[x.year, x.round, x.station] == x.line}
    return [(y, station, c, s, share[y, station, c, 2], share[y, station, c, 2] - s)
            for (y, station, c, n), s in share.items() if n == 1 and (y, station, c, 2) in share]


def all_rows(folder):
    entries = {e["file_name"]: e for e in table(folder, "file_manifest") if e["election"] == "presidential"}
    for r in table(folder, "presidential_returns"):
        if r["source_file"] in entries:
            e = entries[r["source_file"]]
            yield e, {h: nn(r.get(c)) for h, c in zip(e["header"], e["columns"])}, r


def station_consistency_checks(folder):
    result = []
    for e, f, r in all_rows(folder):
        votes = sum(f[h] or 0 for h, _ in presidential_labels(e))
        for check, parts, whole in (("ballots", ["blancs", "nuls", "exprimes"], "votants_urne"), ("candidates", [], "exprimes"),
                                    ("registered", ["abstentions", "votants_emarg"], "inscrits")):
            if all(f.get(x) is not None for x in [*parts, whole]):
                actual = sum(f[x] for x in parts) if parts else votes
                if actual != f[whole]:
                    result.append((r["source_file"], r["line_no"], check, f[whole], actual))
    return result


def conform_schema(folder):
    return [(r["source_file"], r["line_no"], h, f[h], "fraction" if f[h] % 1 else "negative" if f[h] < 0 else "overflow")
            for e, f, r in all_rows(folder) for h, _ in presidential_labels(e) if not loads(f[h])]


def commune_presidential_totals(folder):
    result = []
    cells = [(x, c) for x in lines(folder) for c in x.known]
    for key, found in grouped(cells, lambda s: (None if s[0].station is None else s[0].station.split("_")[0], s[0].year, s[0].round, s[1])).items():
        votes = [x.votes[c] for x, c in found if c in x.votes]
        result.append((*key, int(sum(votes)) if votes else None, len({x.station for x, _ in found} - {None})))
    return result


def unresolved_labels(folder):
    ids, sources, votes = alias_index(folder), defaultdict(set), defaultdict(list)
    for e, fields, kept in kept_returns(folder):
        for h, label in presidential_labels(e):
            if ids.get(label) is None:
                sources["presidential", label].add(e["entry_id"])
                votes["presidential", label] += [r[fields[h]] for r in kept]
    for e, slates, kept in kept_slates(folder):
        for name, at in slates.items():
            if ids.get(name.upper()) is None:
                sources["municipal", name.upper()].add(e["entry_id"])
                votes["municipal", name.upper()] += [number(v[at]) for v in kept]
    known = {k: [v for v in found if v is not None] for k, found in votes.items()}
    return [(*k, len(found), float(sum(known[k])) if known[k] else None) for k, found in sources.items()]


def party_ids(folder):
    return {name: i for i, name, _ in parties(folder)}


def orphan_candidates(folder):
    used = {f[5] for f in presidential_facts(folder)} | {f[5] for f in municipal_facts(folder)}
    roster = sorted(table(folder, "candidate_roster"), key=lambda r: r["ordinal"])
    return [(i, *candidates(folder)[i], party_ids(folder).get(nn(r["party"]))) for i, r in enumerate(roster, 1) if i not in used]


def bloc_vote_shares(folder):
    bloc = {name: b for _, name, b in parties(folder)}
    roster = {i: bloc.get(nn(r["party"])) for i, r in enumerate(sorted(table(folder, "candidate_roster"), key=lambda r: r["ordinal"]), 1)}
    votes = defaultdict(list)
    for election, facts in (("presidential", presidential_facts(folder)), ("municipal", municipal_facts(folder))):
        for _, _, n, num_tour, year, c in facts:
            votes[election, year, num_tour, roster[c]] += [] if n is None else [n]
    totals = Counter()
    for key, found in votes.items():
        totals[key[:3]] += sum(found)
    return [(*key, sum(found) if found else None, ratio(sum(found) if found else None, totals[key[:3]])) for key, found in votes.items()]


def check_foreign_keys(folder):
    known = alias_index(folder, overrides=False)
    result = [("candidate_roster.party", r["ordinal"], r["party"]) for r in table(folder, "candidate_roster")
              if nn(r["party"]) is not None and r["party"] not in party_ids(folder)]
    for r in sorted(table(folder, "alias_overrides"), key=lambda r: r["ordinal"]):
        if r["canonical"] not in known:
            result.append(("alias_overrides.canonical", r["ordinal"], r["canonical"]))
        known[r["alias"]] = known.get(r["canonical"])
    return result


REPORTS = [
    (presidential_jobs.station_turnout, station_turnout), (presidential_jobs.turnout_by_constituency, turnout_by_constituency),
    (presidential_jobs.station_winners, station_winners), (presidential_jobs.constituency_rankings, constituency_rankings),
    (presidential_jobs.candidate_top_stations, candidate_top_stations), (presidential_jobs.round_swing, round_swing),
    (presidential_jobs.station_consistency_checks, station_consistency_checks), (presidential_jobs.conform_schema, conform_schema),
    (presidential_jobs.commune_presidential_totals, commune_presidential_totals), (source_jobs.unresolved_labels, unresolved_labels),
    (source_jobs.orphan_candidates, orphan_candidates), (source_jobs.bloc_vote_shares, bloc_vote_shares),
    (dimension_jobs.check_foreign_keys, check_foreign_keys),
]


@pytest.mark.parametrize("job, reference", REPORTS, ids=lambda f: f.__name__)
def test_report(spark, small, job, reference):
    def sortable(rows):
        return sorted((tuple(float(v) if isinstance(v, int) else v for v in r) for r in rows), key=str)

    want = reference(small)
    assert want and sortable(job(spark, small).collect()) == sortable(want)


def test_turnout_quantiles_are_values_of_fitting_rank(spark, small):
    turnout = grouped([r for r in station_turnout(small) if r[4] is not None], lambda r: r[0])
    for r in presidential_jobs.turnout_quantiles(spark, small).collect():
        values = sorted(x[4] for x in turnout.pop(r.source_file))
        assert r.rows == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1
    assert not turnout

def dealt_out(frame, capsys) -> list[str]:
    """What the rows of a query are dealt out by."""
    capsys.readouterr()
    frame.explain()
    return [x.strip() for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in x]


def by_line(frame, capsys) -> list[str]:
    return [x for x in dealt_out(frame, capsys) if "line_no" in x]


def test_shares_are_found_within_their_line(spark, small, capsys):
    assert not by_line(presidential_jobs.line_shares(presidential_jobs.presidential(spark, small)), capsys)


def test_winners_are_found_within_their_line(spark, small, capsys):
    assert not by_line(presidential_jobs.station_winners(spark, small), capsys)


def test_rounds_are_compared_by_station_only(spark, small, capsys):
    assert not by_line(presidential_jobs.round_swing(spark, small), capsys)


def test_versions_of_a_station_are_told_apart_by_checksum(spark, small, capsys):
    keys = presidential_jobs.check_primary_key(spark, small)
    capsys.readouterr()
    keys.explain()
    assert "sha2(" in capsys.readouterr().out


def test_repeated_lines_are_found_by_checksum(spark, small, capsys):
    found = dealt_out(presidential_jobs.station_winners(spark, small), capsys)
    assert any("_sum" in x for x in found) and not any("geo_shape" in x for x in found)


def test_repeated_lines_count_once(spark):
    manifest = spark.createDataFrame([(1, "presidential", 2012, 1, "a.csv", "bureaux", None, ["bureaux", "x y"], ["bureaux", "x_y"])], (
        "entry_id long, election string, year int, round int, file_name string, station_column string, count_prefix string, "
        "header array<string>, columns array<string>"))
    rows = [("a.csv", 4, "s", 0.0), ("a.csv", 3, " s", -0.0), ("a.csv", 3, " s", -0.0), ("a.csv", 5, None, 0.0), ("a.csv", 6, "s", None)]
    returns = spark.createDataFrame(rows, "source_file string, line_no long, bureaux string, x_y double")
    kept = presidential.kept_rows(returns, presidential.Layout(manifest, returns), spark)
    assert sorted((r.line_no, r.copies, r.bureaux, str(r.x_y)) for r in kept.collect()) == [
        (3, 3, "s", "0.0"), (5, 1, None, "0.0"), (6, 1, "s", "None")]


def test_rounds_carry_no_long_texts(spark, small, capsys):
    found = dealt_out(presidential_jobs.round_swing(spark, small), capsys)
    assert any("_sum" in x for x in found) and not any("geo_shape" in x for x in found)


def test_stations_of_both_rounds_carry_no_long_texts(spark, small, capsys):
    found = dealt_out(presidential_jobs.station_rounds(presidential_jobs.presidential(spark, small)), capsys)
    assert any("_sum" in x for x in found) and not any("geo_shape" in x for x in found)


def test_tasks_that_compare_rounds_grow_in_number_with_the_table(spark, small, capsys):
    p = presidential_jobs.presidential(spark, small)
    found = [x for x in dealt_out(presidential_jobs.round_swing(spark, small), capsys) if "(station" in x]
    assert len(found) == 1 and f", {p.grouping_tasks()}), REPARTITION_BY_NUM" in found[0]


def test_rounds_of_a_station_in_several_sources(spark):
    fields = ["bureaux", "exprimes", "x"]
    manifest = spark.createDataFrame([(i, "presidential", year, n, f"{i}.csv", "bureaux", None, fields, fields) for i, year, n in (
        (1, 2012, 1), (2, 2012, 2), (3, 2012, 1), (4, 2017, 1), (5, 2017, 3))], (
        "entry_id long, election string, year int, round int, file_name string, station_column string, count_prefix string, "
        "header array<string>, columns array<string>"))
    rows = [("1.csv", 2, "a", 4.0, 1.0), ("1.csv", 3, "a", 4.0, 2.0), ("2.csv", 3, "a", 4.0, 3.0), ("2.csv", 2, "a", 4.0, 4.0), ("3.csv", 9, "a", 8.0, 1.0),
            ("1.csv", 4, "b", 4.0, 1.0), ("2.csv", 4, "b", 0.0, 1.0), ("2.csv", 5, "b", 4.0, 1.0), ("4.csv", 2, "a", 4.0, 1.0), ("5.csv", 2, "a", 4.0, 1.0)]
    returns = spark.createDataFrame(rows, "source_file string, line_no long, bureaux string, exprimes double, x double")
    index = spark.createDataFrame([("X", 7)], "key string, candidat_id long")
    p = presidential.presidential_inputs(spark, returns, manifest, index, spark.createDataFrame([(7, "X", "Y")], "id long, nom string, prenom string"))
    got = [(r.annee, r.station, sorted(tuple(s) for s in r["first"]), [tuple(s) for s in r.second]) for r in presidential_jobs.station_rounds(p).collect()]
    assert got == [(2012, "a", [(7, 0.125), (7, 0.25)], [(7, 1.0)])]


def test_repeated_lines_are_held_without_copies_of_their_counts(spark, small, capsys):
    rounds = presidential_jobs.station_rounds(presidential_jobs.presidential(spark, small))
    capsys.readouterr()
    rounds.explain()
    assert "first(exprimes" not in capsys.readouterr().out


def test_votes_of_each_source_come_from_its_own_columns(spark):
    manifest = spark.createDataFrame(
        [(i, "presidential", year, round, f"{i}.csv", "bureaux", None, ["bureaux", *c], ["bureaux", *c])
         for i, (year, round, c) in enumerate([(2012, 1, ["a", "b"]), (2012, 2, ["a"]), (2017, 1, ["b", "c"])], 1)], (
            "entry_id long, election string, year int, round int, file_name string, station_column string, count_prefix string, "
            "header array<string>, columns array<string>"))
    rows = [("1.csv", 1, "s", 1.0, 2.0, 9.0), ("1.csv", 2, "s", 1.0, 2.0, None), ("2.csv", 1, "s", 4.0, None, None), ("3.csv", 1, "t", 5.0, 6.0, 7.0)]
    returns = spark.createDataFrame(rows, "source_file string, line_no long, bureaux string, a double, b double, c double")
    index = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "key string, candidat_id long")
    names = spark.createDataFrame([(i, "n", "p") for i in (1, 2, 3)], "id long, nom string, prenom string")
    blocs = spark.createDataFrame([(1, "left"), (2, "right"), (3, "right")], "candidat_id long, bloc string")
    inputs = presidential.presidential_inputs(spark, returns, manifest, index, names)

    def votes(found):
        return sorted((r.entry_id, r.annee, r.num_tour, r.line_no, r.station, sorted(map(tuple, r.votes))) for r in found.bloc_votes(blocs).collect())

    first = [(1, 2012, 1, 1, "s", [("left", 1.0), ("right", 2.0)]), (3, 2017, 1, 1, "t", [("right", 13.0)])]
    assert votes(inputs.of_round(1)) == first
    assert votes(inputs) == sorted([*first, (2, 2012, 2, 1, "s", [("left", 4.0)])])
    assert [{"a", "b", "c"} & set(p.kept().columns) for p in inputs.by_source()] == [{"a", "b"}, {"a"}, {"b", "c"}]
