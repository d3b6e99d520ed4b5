"""Jobs that relate station results to the past, to municipal votes and to area indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.jobs import municipal_jobs as mj
from ballotflow.jobs import presidential_jobs as pj
from ballotflow.jobs.common import read_table, stored
from ballotflow.jobs.source_jobs import candidate_blocs
from ballotflow.plans import forecast
from ballotflow.plans import indicators as ind
from ballotflow.plans import municipal as mun


def station_bloc_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and share per political bloc on every presidential station line."""
    return forecast.station_bloc_shares(pj.presidential(spark, tables_dir).bloc_votes(candidate_blocs(spark, tables_dir)))


def municipal_bloc_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(annee, num_tour, commune, bloc, nb_voix) of every municipal fact."""
    facts = mun.slate_facts(mj.municipal(spark, tables_dir), mj.resolved_keys(spark, tables_dir)).where(F.col("problem").isNull())
    return facts.join(candidate_blocs(spark, tables_dir), "candidat_id", "left").select(
        F.col("year").cast("int").alias("annee"), F.col("round").cast("int").alias("num_tour"),
        mun.commune_of(F.col("path")).alias("commune"), "bloc", F.col("nb_voix").cast("long").alias("nb_voix"))


def annual_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly averages of the four indicators in every zone."""
    series = {measure: read_table(spark, tables_dir, table) for table, measure in ind.SERIES}
    return ind.indicator_annual(ind.indicator_panel(read_table(spark, tables_dir, "unemployment_wide"), series))


def first_round_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bloc shares of all first rounds, added up once for the several steps that read them."""
    votes = pj.presidential(spark, tables_dir).of_round(1).bloc_votes(candidate_blocs(spark, tables_dir))
    return stored(forecast.station_bloc_shares(votes), "bloc-shares")


def forecast_features(spark: SparkSession, tables_dir: str, shares: DataFrame | None = None) -> DataFrame:
    """Each station's bloc shares beside its previous ones, its commune's municipal vote and its zone's indicators."""
    manifest = read_table(spark, tables_dir, "file_manifest")
    years = manifest.where(F.col("election") == "municipal").select("year").distinct().collect()
    return forecast.forecast_features(
        shares or first_round_shares(spark, tables_dir), municipal_bloc_votes(spark, tables_dir).where(F.col("num_tour") == 1),
        [r.year for r in years], annual_indicators(spark, tables_dir), read_table(spark, tables_dir, "commune_zones"))


def bloc_share_forecast(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Expected bloc shares of every station at the first round of ``year``, by default the next election."""
    features = stored(forecast_features(spark, tables_dir), "forecast-features")
    if year is None:
        year = features.agg(F.max("annee")).first()[0] or 0
    return forecast.forecast_shares(features, year)


def zone_forecast(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Expected bloc shares and the leading bloc of every employment zone at the first round of ``year``, by default the next election."""
    shares = first_round_shares(spark, tables_dir)
    features = stored(forecast_features(spark, tables_dir, shares), "forecast-features")
    if year is None:
        year = features.agg(F.max("annee")).first()[0] or 0
    returns = pj.presidential(spark, tables_dir)
    ballots = returns.kept().select("source_file", "line_no", returns.layout.field_value("exprimes", "double").alias("exprimes"))
    weights = forecast.ballots_of_stations(shares, ballots, year - forecast.TERM)
    return forecast.zone_forecast(forecast.forecast_shares(features, year), forecast.forecast_shares(features, year - forecast.TERM),
                                  weights, read_table(spark, tables_dir, "commune_zones"))


def forecast_backtest(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Errors per bloc of forecasting the election of ``year`` from earlier ones, and of repeating the result before it."""
    return forecast.backtest(stored(forecast_features(spark, tables_dir), "forecast-features"), year)


def indicator_bloc_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each bloc's share moves with each indicator across all zones, for every election and round."""
    cells = pj.presidential(spark, tables_dir).loaded_cells().join(candidate_blocs(spark, tables_dir), "candidat_id", "left")
    national = cells.select(F.lit("presidential").alias("election"), F.col("annee").cast("int"), F.col("num_tour").cast("int"),
                            forecast.commune_of_station(F.col("station")).alias("commune"), "bloc", F.col("nb_voix").cast("long"))
    local = municipal_bloc_votes(spark, tables_dir).withColumn("election", F.lit("municipal"))
    shares = forecast.zone_shares(national.unionByName(local), read_table(spark, tables_dir, "commune_zones"))
    return forecast.indicator_correlations(shares, annual_indicators(spark, tables_dir))
