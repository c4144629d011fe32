"""Queries that fit and apply each model on the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.models import clusters, forecast, imputation, matching
from hoplake.sources.inputs import MATCH_LABELS, SILVER_STORE, SNAPSHOTS


def predict_missing_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the type for listings without one, and for held-out listings for evaluation."""
    return imputation.suggest_types(SNAPSHOTS.read(spark, sf_dir))


def predict_missing_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the country for listings without one, and for held-out listings for evaluation."""
    return imputation.suggest_countries(SNAPSHOTS.read(spark, sf_dir))


def duplicate_pair_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each unlabelled or held-out pair refers to the same site."""
    return matching.score_pairs(
        MATCH_LABELS.read(spark, sf_dir), SILVER_STORE.read(spark, sf_dir)
    )


def map_cluster_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all geolocated breweries into twenty clusters for the map's world view."""
    return clusters.cluster_centers(SILVER_STORE.read(spark, sf_dir))


def count_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's daily growth and its forecast brewery count 30 days ahead."""
    return forecast.forecast_counts(SNAPSHOTS.read(spark, sf_dir))
