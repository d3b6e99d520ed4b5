"""Bloc shares per polling station, the table a forecast learns from, and the forecast.

All of it is DataFrame code; only sums over stations, a few numbers per bloc, reach the
driver, where a small linear system is solved for each bloc.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions.numbers import safe_ratio
from ballotflow.functions.text import strip_unicode

TERM = 5  # years between presidential elections
INDICATORS = ("taux_chomage", "taux_criminalite", "taux_pauvrete", "revenu_median")


def commune_of_station(station: Column) -> Column:
    """The commune code that begins a station id."""
    return F.substring_index(station, "_", 1)


def station_bloc_shares(lines: DataFrame) -> DataFrame:
    """Votes and share of each bloc on every station line; ``lines`` have ``votes``, an array of bloc and votes.

    All votes of a line stand in one row, so they are added up there and are never dealt out.
    """
    line = ["source_file", "line_no", "station", F.col("annee").cast("int"), F.col("num_tour").cast("int")]
    counted = lines.withColumn("votes", F.transform("votes", lambda v: F.struct(
        v["bloc"].alias("bloc"), F.coalesce(v["votes"], F.lit(0.0)).cast("long").alias("votes"))))
    total = F.aggregate("votes", F.lit(0).cast("long"), lambda t, v: t + v["votes"])
    each = counted.select(*line, total.alias("_total"), F.inline("votes"))
    return each.withColumn("share", safe_ratio("votes", "_total")).drop("_total")


def commune_bloc_shares(votes: DataFrame) -> DataFrame:
    """(annee, commune, shares) from (annee, commune, bloc, nb_voix): an array of bloc and share, for communes with votes."""
    sums = votes.groupBy("annee", "commune", "bloc").agg(F.coalesce(F.sum("nb_voix"), F.lit(0)).alias("votes"))
    whole = sums.groupBy("annee", "commune").agg(F.sum("votes").alias("total"), F.collect_list(F.struct("bloc", "votes")).alias("blocs"))
    return whole.where(F.col("total") > 0).select("annee", "commune", F.transform(
        "blocs", lambda b: F.struct(b["bloc"].alias("bloc"), (b["votes"] / F.col("total")).alias("share"))).alias("shares"))


def share_of(shares: Column, bloc: Column) -> Column:
    """A bloc's share in an array of bloc and share: 0 if the array lacks it, null without an array."""
    mine = F.get(F.filter(shares, lambda s: s["bloc"].eqNullSafe(bloc)), F.lit(0))
    return F.when(shares.isNotNull(), F.coalesce(mine["share"], F.lit(0.0)))


def forecast_features(shares: DataFrame, municipal_votes: DataFrame, municipal_years: Sequence[int], annual: DataFrame,
                      zones: DataFrame) -> DataFrame:
    """One row per election year, station that voted five years before, and bloc: its share then and now, and its setting.

    ``shares`` are ``station_bloc_shares``, of which first rounds count; the year after the
    last one held is added, with null shares. ``municipal_votes`` has (annee, commune, bloc,
    nb_voix) of first rounds, of which the latest of ``municipal_years`` before the election is taken.
    ``annual`` are yearly indicators per zone, read two years before the election, and
    ``zones`` maps communes to zones.
    """
    first = shares.where(F.col("num_tour") == 1)
    seen = first.groupBy("annee").agg(F.collect_set(F.struct("bloc")).alias("blocs")).collect()
    held = sorted(r.annee for r in seen)
    blocs = sorted({b.bloc for r in seen for b in r.blocs}, key=lambda b: (b is None, b))
    years = [*held, held[-1] + TERM] if held else []
    lines = first.where(F.col("station").isNotNull()).groupBy("annee", "station", "line_no").agg(
        F.sum("votes").alias("total"), F.collect_list(F.struct("bloc", "share")).alias("shares"))
    voted = lines.where(F.col("total") > 0).groupBy("annee", "station").agg(F.min_by("shares", "line_no").alias("shares"))
    before = voted.select((F.col("annee") + TERM).alias("annee"), "station", F.col("shares").alias("previous"))
    stations = before.where(F.col("annee").isin(years)).join(voted, ["annee", "station"], "left")

    latest = {y: max((m for m in municipal_years if m < y), default=None) for y in years}
    municipal_year = F.create_map(*[F.lit(x) for pair in latest.items() for x in pair]) if years else F.lit(None)
    local = commune_bloc_shares(municipal_votes).select(
        F.col("annee").alias("municipal_year"), "commune", F.col("shares").alias("municipal"))
    zone = zones.select(F.col("code_commune").alias("commune"), strip_unicode("libze2020").alias("zone"))
    setting = annual.select("zone", (F.col("annee") + 2).alias("annee"), *INDICATORS)
    placed = (stations.withColumn("commune", commune_of_station(F.col("station")))
              .withColumn("municipal_year", (municipal_year[F.col("annee")] if years else municipal_year).cast("int"))
              .join(local, ["municipal_year", "commune"], "left").join(zone, "commune", "left").join(setting, ["zone", "annee"], "left"))
    each = placed.withColumn("bloc", F.explode(F.array(*[F.lit(b).cast("string") for b in blocs]).cast("array<string>")))
    return each.select("annee", "station", "bloc", *[share_of(F.col(c), F.col("bloc")).alias(n) for c, n in (
        ("shares", "share"), ("previous", "previous_share"), ("municipal", "municipal_share"))], *INDICATORS)


TERMS = ("pull", "local", *INDICATORS)


def known_blocs(features: DataFrame, year: int) -> list[str | None]:
    """Blocs with votes in any election before that of ``year``, municipal ones included."""
    earlier = (F.col("previous_share") > 0) | (F.col("municipal_share") > 0) | ((F.col("annee") < year) & (F.col("share") > 0))
    return [r.bloc for r in features.where((F.col("annee") <= year) & earlier).select("bloc").distinct().collect()]


def forecast_terms(features: DataFrame, year: int) -> DataFrame:
    """What may move a bloc's share, for elections up to ``year`` and the blocs known before it.

    ``pull`` is the way to an even split, ``local`` the way to the commune's municipal vote,
    and the indicators are counted in standard deviations from the average station of that
    year. What is missing doesn't move the share.
    """
    blocs = known_blocs(features, year)
    known = F.exists(F.array(*[F.struct(F.lit(b).cast("string").alias("b")) for b in blocs]), lambda k: k["b"].eqNullSafe(F.col("bloc"))) \
        if blocs else F.lit(False)
    rows = features.where((F.col("annee") <= year) & known)
    usual = rows.groupBy("annee").agg(*[f(c).alias(f"{n}_{c}") for c in INDICATORS for n, f in (("mean", F.avg), ("sd", F.stddev_pop))])

    def standard(c: str) -> Column:
        return F.coalesce(safe_ratio(F.col(c) - F.col(f"mean_{c}"), F.col(f"sd_{c}")), F.lit(0.0)).alias(c)

    previous = F.col("previous_share")
    # One row for each election year.
    return rows.join(F.broadcast(usual), "annee").select(
        "annee", "station", "bloc", "share", "previous_share", (1 / F.lit(max(len(blocs), 1)) - previous).alias("pull"),
        F.coalesce(F.col("municipal_share") - previous, F.lit(0.0)).alias("local"), *[standard(c) for c in INDICATORS])


def solve_terms(sums: dict[str | None, tuple[int, np.ndarray, np.ndarray]], caution: float = 0.01) -> dict[str | None, np.ndarray]:
    """Least-squares weights of the terms for each bloc, from its rows, products of terms, and products with the change.

    ``pull`` and ``local`` weigh the same for all blocs; each bloc answers to the indicators
    in its own way, held back by ``caution`` so that few stations can't make it large.
    """
    shared, own = 2, len(TERMS) - 2
    size = shared + own * len(sums)
    left, right = np.eye(size) * 1e-9, np.zeros(size)
    places = {}
    for i, (bloc, (rows, products, changes)) in enumerate(sums.items()):
        at = places[bloc] = [*range(shared), *range(shared + i * own, shared + (i + 1) * own)]
        left[np.ix_(at, at)] += products + np.diag([0.0] * shared + [caution * rows] * own)
        right[at] += changes
    weights = np.linalg.solve(left, right)
    return {bloc: weights[at] for bloc, at in places.items()}


def forecast_shares(features: DataFrame, year: int) -> DataFrame:
    """(annee, station, bloc, share, previous_share): the expected first-round shares of ``year``.

    Fitted to the change of shares at all earlier elections in ``features``; without one, the
    previous shares are repeated. Shares are kept from 0 to 1 and add up to 1 at each station.
    No result of ``year`` has any influence; a bloc that appears in that year is expected at 0.
    """
    terms = forecast_terms(features, year)
    change = F.col("share") - F.col("previous_share")
    pairs = [(i, j) for i in range(len(TERMS)) for j in range(i, len(TERMS))]
    found = terms.where((F.col("annee") < year) & F.col("share").isNotNull()).groupBy("bloc").agg(
        F.count("*").alias("rows"), F.array(*[F.sum(F.col(TERMS[i]) * F.col(TERMS[j])) for i, j in pairs]).alias("products"),
        F.array(*[F.sum(F.col(t) * change) for t in TERMS]).alias("changes")).collect()
    sums = {}
    for r in found:
        products = np.zeros((len(TERMS), len(TERMS)))
        for (i, j), v in zip(pairs, r.products, strict=True):
            products[i, j] = products[j, i] = v
        sums[r.bloc] = r.rows, products, np.array(r.changes)
    fitted = [(bloc, w.tolist()) for bloc, w in solve_terms(sums).items()] if sums else []
    weights = features.sparkSession.createDataFrame(fitted, "fitted_bloc string, weights array<double>")
    # One row for each bloc.
    weighed = terms.where(F.col("annee") == year).join(F.broadcast(weights), F.col("bloc").eqNullSafe(F.col("fitted_bloc")), "left")
    moved = F.col("previous_share") + sum(F.coalesce(F.col("weights")[i], F.lit(0.0)) * F.col(t) for i, t in enumerate(TERMS))
    raw = weighed.select("annee", "station", "bloc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), moved)).alias("raw"), "previous_share")
    expected = raw.withColumn("share", safe_ratio("raw", F.sum("raw").over(Window.partitionBy("station"))))
    new = features.where(F.col("annee") == year).select("annee", "station", "bloc", "previous_share")
    keys = [F.col("n.station") == F.col("e.station"), F.col("n.bloc").eqNullSafe(F.col("e.bloc"))]
    return new.alias("n").join(expected.alias("e"), keys, "left").select(
        "n.annee", "n.station", "n.bloc", F.coalesce("e.share", F.lit(0.0)).alias("share"), "n.previous_share")


def backtest(features: DataFrame, year: int) -> DataFrame:
    """Per bloc, how far the forecast of ``year`` was off, and how far the previous result would have been."""
    held = features.where((F.col("annee") == year) & F.col("share").isNotNull()).select("station", "bloc", F.col("share").alias("actual"))
    expected = forecast_shares(features, year)
    keys = [F.col("h.station") == F.col("f.station"), F.col("h.bloc").eqNullSafe(F.col("f.bloc"))]
    both = held.alias("h").join(expected.alias("f"), keys).select("h.bloc", "h.actual", "f.share", "f.previous_share")
    return both.groupBy("bloc").agg(
        F.count("*").alias("stations"), F.avg("actual").alias("actual"), F.avg("share").alias("forecast"),
        F.avg(F.abs(F.col("share") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("previous_share") - F.col("actual"))).alias("naive_error"))


def ballots_of_stations(shares: DataFrame, ballots: DataFrame, year: int) -> DataFrame:
    """(station, weight): valid ballots on the line that counts for each station in the first round of ``year``.

    That is a station's first line with votes. ``ballots`` has (source_file, line_no, exprimes);
    stations without a positive number there are left out.
    """
    lines = (shares.where((F.col("num_tour") == 1) & (F.col("annee") == year) & F.col("station").isNotNull())
             .groupBy("source_file", "line_no", "station").agg(F.sum("votes").alias("total")).where(F.col("total") > 0))
    counted = lines.groupBy("station").agg(F.min(F.struct("line_no", "source_file")).alias("line")).select("station", "line.*")
    weighed = counted.join(ballots, ["source_file", "line_no"]).select("station", F.nanvl("exprimes", F.lit(0.0)).alias("weight"))
    return weighed.where(F.col("weight") > 0)


def zone_forecast(expected: DataFrame, earlier: DataFrame, weights: DataFrame, zones: DataFrame) -> DataFrame:
    """Expected shares of every bloc per employment zone, beside the last result and what had been forecast for it.

    ``expected`` and ``earlier`` are ``forecast_shares`` of the coming election and of the last one,
    averaged with the ``weights`` of ``ballots_of_stations``. Stations outside all zones form a group
    of their own, without a name. A station without an earlier forecast doesn't count in ``previous_forecast``.
    """
    zone = zones.select(F.col("code_commune").alias("commune"), strip_unicode("libze2020").alias("zone"))
    keys = [F.col("e.station") == F.col("b.station"), F.col("e.bloc").eqNullSafe(F.col("b.bloc"))]
    rows = (expected.join(weights, "station").alias("e").join(earlier.alias("b"), keys, "left")
            .select(commune_of_station(F.col("e.station")).alias("commune"), "e.bloc", "e.weight", "e.previous_share",
                    F.col("e.share").alias("forecast_share"), F.col("b.share").alias("previous_forecast"))
            .join(zone, "commune", "left"))

    def average(share: str) -> Column:
        weight = F.when(F.col(share).isNotNull(), F.col("weight"))
        return (F.sum(weight * F.col(share)) / F.sum(weight)).alias(share)

    groups = rows.groupBy("zone", "bloc").agg(
        F.count("*").alias("stations"), average("previous_share"), average("forecast_share"), average("previous_forecast"))
    # A zone has one row for each bloc here.
    order = Window.partitionBy("zone").orderBy(F.desc("forecast_share"), F.asc_nulls_last("bloc"))
    return groups.withColumn("leads", F.row_number().over(order) == 1)


def zone_shares(votes: DataFrame, zones: DataFrame) -> DataFrame:
    """(election, annee, num_tour, zone, bloc, share) for every zone with votes and every bloc of that election.

    ``votes`` has (election, annee, num_tour, commune, bloc, nb_voix). Votes are added up per
    commune before zones are looked up. A bloc without votes in a zone has share 0 there.
    """
    poll = ["election", "annee", "num_tour"]
    zone = zones.select(F.col("code_commune").alias("commune"), strip_unicode("libze2020").alias("zone")).where(F.col("zone").isNotNull())
    local = votes.groupBy(*poll, "commune", "bloc").agg(F.coalesce(F.sum("nb_voix"), F.lit(0)).alias("votes")).join(zone, "commune")
    sums = local.groupBy(*poll, "zone", "bloc").agg(F.sum("votes").alias("votes"))
    blocs = sums.groupBy(*poll).agg(F.collect_set(F.struct("bloc")).alias("all_blocs"))
    whole = sums.groupBy(*poll, "zone").agg(F.sum("votes").alias("total"), F.collect_list(F.struct("bloc", "votes")).alias("held"))
    # One row for each round of an election.
    grid = whole.where(F.col("total") > 0).join(F.broadcast(blocs), poll).withColumn("each", F.explode("all_blocs"))
    mine = F.get(F.filter("held", lambda h: h["bloc"].eqNullSafe(F.col("each.bloc"))), F.lit(0))["votes"]
    return grid.select(*poll, "zone", F.col("each.bloc").alias("bloc"), (F.coalesce(mine, F.lit(0)) / F.col("total")).alias("share"))


def indicator_correlations(shares: DataFrame, annual: DataFrame) -> DataFrame:
    """Correlation over zones of each bloc's share with each indicator of the year before, from ``zone_shares``.

    Null where fewer than two zones have both, or where either side is the same everywhere.
    """
    values = annual.select("zone", (F.col("annee") + 1).alias("annee"), *INDICATORS)
    pairs = shares.join(values, ["zone", "annee"], "left").select("election", "annee", "num_tour", "bloc", "share", F.inline(
        F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value")) for c in INDICATORS])))
    share = F.when(F.col("value").isNotNull(), F.col("share"))
    found = pairs.groupBy("election", "annee", "num_tour", "bloc", "indicator").agg(
        F.count("value").alias("zones"), F.covar_pop(share, F.col("value")).alias("together"),
        (F.stddev_pop(share) * F.stddev_pop("value")).alias("apart"),
        ((F.min(share) < F.max(share)) & (F.min("value") < F.max("value"))).alias("varies"))
    return found.select("election", "annee", "num_tour", "bloc", "indicator", "zones",
                        F.when(F.col("varies"), safe_ratio("together", "apart")).alias("correlation"))
