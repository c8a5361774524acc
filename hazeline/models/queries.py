"""Query entry points that run each model against a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import (
    apportionment,
    filling,
    forecast,
    kriging,
    mixtures,
    profiles,
)
from hazeline.sources.snapshot import read_stored_readings

BACKTEST_START = date(2025, 11, 1)


def pollutant_correlations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each site."""
    return mixtures.pollutant_correlations(read_stored_readings(spark, snapshot))


def pollutant_components(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the top three principal components of the eight pollutants."""
    return mixtures.principal_components(read_stored_readings(spark, snapshot))


def unusual_mixtures(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return readings whose combination of pollutants is anomalous for their site."""
    return mixtures.unusual_mixtures(read_stored_readings(spark, snapshot))


def forecast_pm25(
    spark: SparkSession, snapshot: str, start: date = BACKTEST_START
) -> DataFrame:
    """Backtest the day-ahead forecast of hourly PM2.5."""
    return forecast.backtest(read_stored_readings(spark, snapshot), start)


def impute_pm25(spark: SparkSession, snapshot: str) -> DataFrame:
    """Impute missing PM2.5 values, including holdout predictions for evaluation."""
    return filling.impute_pm25(read_stored_readings(spark, snapshot))


def predict_missing_aqi(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict missing AQI levels, including holdout predictions for evaluation."""
    return filling.predict_missing_aqi(read_stored_readings(spark, snapshot))


def cluster_site_profiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group sites into four clusters by the shape of their diurnal PM2.5 profile."""
    return profiles.cluster_profiles(read_stored_readings(spark, snapshot))


def source_apportionment(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate how much traffic, heating and other sources contribute to each site's pollutants."""
    return apportionment.apportion_sources(read_stored_readings(spark, snapshot))


def kriged_map(spark: SparkSession, snapshot: str) -> DataFrame:
    """Interpolate daily PM2.5 maps between sites, with prediction intervals."""
    return kriging.kriged_map(read_stored_readings(spark, snapshot))
