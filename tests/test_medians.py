"""Exact medians and station outliers against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest

from ballotflow.jobs.presidential_jobs import presidential, station_measures, station_outliers
from ballotflow.operators.medians import exact_medians
from by_hand import alias_index, kept_returns, loads, presidential_labels


@pytest.mark.parametrize("sorted_values", [1, 7, 1000])
def test_medians_of_groups_of_all_shapes(spark, sorted_values):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 9) for _ in range(501)], "even": [rng.random() for _ in range(400)], None: [2.0, 5.0],
        "same": [0.1] * 50, "two values": [1.0] * 30 + [1e300] * 30, "apart": [0.0] * 20 + [0.25, 0.75] + [1.0] * 20,
        "close": [1 + i * 2.0 ** -52 for i in range(60)], "negative": [-i / 7 for i in range(90)], "one": [4.5],
    }
    rows = [(key, v) for key, values in groups.items() for v in rng.sample(values, len(values))]
    table = spark.createDataFrame(rows, "kind string, v double")
    got = {r.kind: r.median for r in exact_medians(table, ["kind"], "v", sorted_values).collect()}
    assert got == {key: median(values) for key, values in groups.items()}


def test_medians_of_nothing(spark):
    assert exact_medians(spark.createDataFrame([], "kind string, v double"), ["kind"], "v").count() == 0


def outliers(folder: str) -> list[tuple]:
    idx, groups = alias_index(folder), defaultdict(list)

    def ratio(a, b):
        return None if a is None or not b else a / b

    for e, fields, kept in kept_returns(folder):
        for r in kept:
            def value(name, line=r, of=fields):
                return line.get(of.get(name))

            votes = defaultdict(list)
            for h, label in presidential_labels(e):
                if idx.get(label) is not None and loads(r[fields[h]]) and r[fields[h]] is not None:
                    votes[idx[label]].append(r[fields[h]])
            measures = [("turnout", None, ratio(value("votants_urne"), value("inscrits")))]
            measures += [("share", cid, ratio(sum(v), value("exprimes"))) for cid, v in votes.items()]
            for measure, cid, v in measures:
                if v is not None:
                    groups[e["file_name"], value("circonscription"), measure, cid].append((r["line_no"], r[fields[e["station_column"]]], v))
    found = []
    for (source, place, measure, cid), rows in groups.items():
        middle = median(v for *_, v in rows)
        mad = median(abs(v - middle) for *_, v in rows)
        found += [(source, line, measure, cid, station, place, v, middle, (v - middle) / mad)
                  for line, station, v in rows if mad > 0 and abs(v - middle) > 5 * mad]
    return found


@pytest.mark.parametrize("sorted_values", [5, 100_000])
def test_station_outliers(spark, small, sorted_values):
    got = [tuple(r) for r in station_outliers(spark, small, sorted_values=sorted_values).collect()]
    want = outliers(small)
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_turnout_and_shares_take_one_pass_over_the_returns(spark, small, capsys):
    measures = station_measures(presidential(spark, small))
    capsys.readouterr()
    measures.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
