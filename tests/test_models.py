"""The transfer estimator recovers a known transfer matrix from station shares."""

import numpy as np

from ballotflow.jobs.model_jobs import estimate_transfers, station_transfers


def test_transfer_round_trip(spark):
    rng = np.random.default_rng(5)
    truth = np.array([[0.9, 0.1], [0.2, 0.8], [0.5, 0.5]])  # made-up transfers of three candidates to two
    x = rng.dirichlet([2.0, 2.0, 2.0], size=200)
    y = x @ truth
    r1 = [(2030, f"S{s}", i + 1, float(x[s, i])) for s in range(200) for i in range(3)]
    r2 = [(2030, f"S{s}", j + 10, float(y[s, j])) for s in range(200) for j in range(2)]
    r2.append((2030, "ONLY_ROUND_2", 10, 1.0))
    rows = estimate_transfers(spark.createDataFrame(r1, "annee int, station string, i long, x double"),
                              spark.createDataFrame(r2, "annee int, station string, j long, y double"))
    got = {(i, j): share for _, i, j, share, _ in rows}
    for i in range(3):
        for j in range(2):
            assert abs(got[(i + 1, j + 10)] - truth[i, j]) < 1e-6
    assert {n for *_, n in rows} == {200}


def test_transfers_from_stations_with_the_shares_of_both_rounds(spark):
    shares = "array<struct<candidat_id:bigint,share:double>>"
    stations = [(2030, [(1, x), (2, 1 - x)], [(8, x), (9, 1 - x)]) for x in (0.1, 0.4, 0.7)]  # made-up stations
    rows = station_transfers(spark.createDataFrame(stations, f"annee int, first {shares}, second {shares}"))
    assert {(i, j): round(share, 6) for _, i, j, share, _ in rows} == {(1, 8): 1, (1, 9): 0, (2, 8): 0, (2, 9): 1}
