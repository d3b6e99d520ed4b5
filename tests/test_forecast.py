"""Bloc shares, the forecast and the correlations against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import correlation

import duckdb
import numpy as np
import pytest

from ballotflow.jobs import forecast_jobs
from ballotflow.plans import forecast
from by_hand import WS, alias_index, kept_returns, loads, nn, parties, presidential_labels, table

INDICATORS = ("taux_chomage", "taux_criminalite", "taux_pauvrete", "revenu_median")


def blocs(folder: str) -> dict:
    """{candidate id: bloc of the party it names}."""
    by_name = {name: bloc for _, name, bloc in parties(folder)}
    roster = sorted(table(folder, "candidate_roster"), key=lambda r: r["ordinal"])
    return {i: by_name.get(nn(r["party"])) for i, r in enumerate(roster, 1)}


def line_votes(folder: str) -> dict:
    """{(file, line, station, year, round): {bloc: votes}}."""
    ids, bloc_of, lines = alias_index(folder), blocs(folder), defaultdict(Counter)
    for e, fields, kept in kept_returns(folder):
        for h, label in presidential_labels(e):
            for r in kept if ids.get(label) is not None else []:
                if loads(r[fields[h]]):
                    line = e["file_name"], r["line_no"], r[fields[e["station_column"]]], e["year"], e["round"]
                    lines[line][bloc_of[ids[label]]] += int(r[fields[h]] or 0)
    return lines


def zones(folder: str) -> dict:
    return {r["code_commune"]: r["libze2020"].strip(WS) for r in table(folder, "commune_zones") if nn(r["libze2020"]) is not None}


def same(got: list, want: list) -> bool:
    """Equal rows in any order, numbers up to rounding."""
    def rounded(rows):
        return sorted((tuple(float(f"{v:.9g}") + 0.0 if isinstance(v, float) else v for v in r) for r in rows), key=str)
    return rounded(got) == rounded(want)


def test_station_bloc_shares(spark, small):
    want = [(*line, bloc, n, n / sum(votes.values()) if sum(votes.values()) else None)
            for line, votes in line_votes(small).items() for bloc, n in votes.items()]
    assert same([tuple(r) for r in forecast_jobs.station_bloc_shares(spark, small).collect()], want)


@pytest.fixture(scope="module")
def invented():
    """Made-up stations whose shares move by one rule: a tenth of the way to an even split, and less to the local vote."""
    rng = np.random.default_rng(4)
    rows = []
    for year in (2017, 2022, 2027):
        for station in range(60):
            previous, local = rng.dirichlet([3, 3, 3]), rng.dirichlet([3, 3, 3])
            share = previous + 0.1 * (1 / 3 - previous) + 0.05 * (local - previous)
            rows += [(year, f"C1_{station}", b, None if year == 2027 else float(share[i]), float(previous[i]), float(local[i]),
                      8.0 + station % 7, None, 14.0, 21000.0) for i, b in enumerate(["A", "B", None])]
    return rows


FEATURES = "annee int, station string, bloc string, share double, previous_share double, municipal_share double, " + ", ".join(
    f"{c} double" for c in INDICATORS)


def test_the_forecast_finds_a_known_rule(spark, invented):
    table = spark.createDataFrame(invented, FEATURES)
    got = {(r.station, r.bloc): r.share for r in forecast.forecast_shares(table, 2027).collect()}
    want = {(s, b): p + 0.1 * (1 / 3 - p) + 0.05 * (m - p) for y, s, b, _, p, m, *_ in invented if y == 2027}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in want)
    errors = forecast.backtest(table, 2022).collect()
    assert {r.bloc for r in errors} == {"A", "B", None} and all(r.stations == 60 and r.forecast_error < 1e-6 < r.naive_error for r in errors)


def test_results_of_the_tested_year_do_not_reach_its_forecast(spark, invented):
    """Other results, and a bloc that stands for the first time that year."""
    changed = [(*r[:3], 1.0 if r[2] == "A" else 0.0, *r[4:]) if r[0] == 2022 else r for r in invented]
    changed += [(*r[:2], "NEW", 0.0 if r[0] == 2017 else 0.5, 0.0, 0.0, *r[6:]) for r in invented if r[2] == "A" and r[0] < 2027]
    before, after = ({(r.station, r.bloc): r.share for r in forecast.forecast_shares(spark.createDataFrame(t, FEATURES), 2022).collect()}
                     for t in (invented, changed))
    assert {k: v for k, v in after.items() if k[1] != "NEW"} == pytest.approx(before)
    assert {v for k, v in after.items() if k[1] == "NEW"} == {0.0}


def test_zone_forecast(spark, small):
    exprimes, first = {}, {}
    for e, fields, kept in kept_returns(small):
        for r in kept if "exprimes" in fields else []:
            exprimes[e["file_name"], r["line_no"]] = float(r[fields["exprimes"]] or 0)
    for (name, line, station, year, num_tour), votes in sorted(line_votes(small).items(), key=lambda x: x[0][1]):
        if (year, num_tour) == (2022, 1) and station is not None and sum(votes.values()):
            first.setdefault(station, exprimes.get((name, line), 0))
    zone_of, sums = zones(small), defaultdict(list)
    earlier = {(r.station, r.bloc): r.share for r in forecast_jobs.bloc_share_forecast(spark, small, 2022).collect()}
    for r in forecast_jobs.bloc_share_forecast(spark, small).collect():
        if first[r.station] > 0:
            sums[zone_of.get(r.station.split("_")[0]), r.bloc].append(
                (first[r.station], r.previous_share, r.share, earlier.get((r.station, r.bloc))))

    def average(rows, i):
        known = [(r[0], r[i]) for r in rows if r[i] is not None]
        return sum(w * v for w, v in known) / sum(w for w, _ in known) if known else None

    want = [(*key, len(rows), *[average(rows, i) for i in (1, 2, 3)]) for key, rows in sums.items()]
    got = forecast_jobs.zone_forecast(spark, small).collect()
    assert want and same([tuple(r)[:-1] for r in got], want)
    for zone in {r.zone for r in got}:
        shares = [r for r in got if r.zone == zone]
        assert math.isclose(sum(r.forecast_share for r in shares), 1)
        assert [r.forecast_share for r in shares if r.leads] == [max(r.forecast_share for r in shares)]


def test_zones_with_ties_and_missing_forecasts(spark):
    """Made-up stations: two blocs level in one zone, a commune without a zone, and a station that is new."""
    rows = [(2027, s, b, v, 0.5) for s in ("C1_1", "C1_2", "C9_1") for b, v in (("B", 0.4), ("A", 0.4), (None, 0.2))]
    schema = "annee int, station string, bloc string, share double, previous_share double"
    earlier = [(2022, "C1_1", b, 1.0 if b is None else 0.0, 0.5) for b in ("A", "B", None)]
    got = forecast.zone_forecast(
        spark.createDataFrame(rows, schema), spark.createDataFrame(earlier, schema),
        spark.createDataFrame([("C1_1", 10.0), ("C1_2", 30.0), ("C9_1", 5.0)], "station string, weight double"),
        spark.createDataFrame([("C1", " Zone ")], "code_commune string, libze2020 string")).collect()
    found = {(r.zone, r.bloc): (r.stations, r.previous_forecast, r.leads) for r in got}
    assert found == {("Zone", "A"): (2, 0.0, True), ("Zone", "B"): (2, 0.0, False), ("Zone", None): (2, 1.0, False),
                     (None, "A"): (1, None, True), (None, "B"): (1, None, False), (None, None): (1, None, False)}


def test_without_earlier_elections_the_previous_result_is_repeated(spark, invented):
    got = forecast.forecast_shares(spark.createDataFrame(invented, FEATURES), 2017).collect()
    assert len(got) == 180 and all(math.isclose(r.share, r.previous_share) for r in got)


def test_correlations_of_few_or_equal_zones(spark):
    """Made-up zones: one bloc is the same everywhere, one moves with unemployment, one round was held in a single zone."""
    shares = [("p", 2022, 1, z, b, s) for z, a in (("x", 0.2), ("y", 0.3), ("z", 0.4)) for b, s in (("A", a), ("B", 0.1), (None, 0.9 - a))]
    shares += [("p", 2022, 2, "x", "A", 1.0)]
    values = [(z, 2021, v, 5.0, None, None) for z, v in (("x", 7.0), ("y", 8.0), ("z", 9.0))]
    got = forecast.indicator_correlations(
        spark.createDataFrame(shares, "election string, annee int, num_tour int, zone string, bloc string, share double"),
        spark.createDataFrame(values, "zone string, annee int, " + ", ".join(f"{c} double" for c in INDICATORS))).collect()
    found = {(r.num_tour, r.bloc, r.indicator): (r.zones, r.correlation and round(r.correlation, 9)) for r in got}
    assert len(found) == 16
    assert found[1, "A", "taux_chomage"] == (3, 1.0) and found[1, None, "taux_chomage"] == (3, -1.0)
    assert found[1, "B", "taux_chomage"] == (3, None) and found[1, "A", "taux_criminalite"] == (3, None)
    assert found[1, "A", "revenu_median"] == (0, None) and found[2, "A", "taux_chomage"] == (1, None)


def test_features_read_bloc_shares_that_were_added_up_once(spark, small):
    files = forecast_jobs.forecast_features(spark, small).inputFiles()
    assert any("/bloc-shares-" in f for f in files) and not any("presidential_returns" in f for f in files)


def test_blocs_are_added_up_within_their_line(spark, small, capsys):
    shares = forecast_jobs.station_bloc_shares(spark, small)
    capsys.readouterr()
    shares.explain()
    assert "hashpartitioning(source_file" not in capsys.readouterr().out
