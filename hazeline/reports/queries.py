"""Report entry points that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.lineage import Scratch
from hazeline.reports import (
    compliance,
    coverage,
    distributions,
    exposure,
    network,
    quantiles,
    summaries,
    timelines,
    trends,
)
from hazeline.sources.snapshot import read_table, read_stored_readings
from hazeline.sources.table import save_by_month


def refetch_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return site-days with missing hours and the requests needed to backfill them."""
    return coverage.refetch_plan(read_stored_readings(spark, snapshot))


def reading_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive readings at each site."""
    return coverage.reading_gaps(read_stored_readings(spark, snapshot))


def stuck_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find runs of identical values at a site, which indicate a stale feed."""
    return coverage.stuck_values(read_stored_readings(spark, snapshot))


def regional_outages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find periods in which most sites in a region reported no readings."""
    return network.regional_outages(read_stored_readings(spark, snapshot))


def daily_value_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure each day's network-wide distribution drift against the previous two weeks."""
    return network.daily_value_drift(read_stored_readings(spark, snapshot))


def daily_site_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write and return the dashboard's daily summary table."""
    summary = summaries.daily_site_summary(read_stored_readings(spark, snapshot))
    return save_by_month(summary, Scratch(spark, "summary").path, "local_date")


def aqi_category_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the share of each AQI category by town, by province and overall."""
    locations = read_table(spark, snapshot, "locations")
    return summaries.category_rollup(read_stored_readings(spark, snapshot), locations)


def worst_sites_daily(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the ten sites with the highest mean PM2.5 for each day."""
    return summaries.worst_sites_daily(read_stored_readings(spark, snapshot))


def weekly_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each site's mean concentrations by weekday and hour."""
    return summaries.weekly_profile(read_stored_readings(spark, snapshot))


def rolling_means(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 mean and 8-hour ozone mean for each reading."""
    return timelines.rolling_means(read_stored_readings(spark, snapshot))


def fill_hourly_series(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resample each site's PM2.5 to a regular hourly series."""
    return timelines.fill_hourly_series(read_stored_readings(spark, snapshot))


def poor_air_episodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find episodes of poor air quality lasting at least three hours at each site."""
    return timelines.poor_air_episodes(read_stored_readings(spark, snapshot))


def ozone_daily_peaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the maximum 8-hour ozone mean per site and day."""
    return exposure.ozone_daily_peaks(read_stored_readings(spark, snapshot))


def nowcast_pm25(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each site's hourly PM2.5 NowCast, which smooths less when values change quickly."""
    return exposure.nowcast_pm25(read_stored_readings(spark, snapshot))


def limit_exceedances(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize the days on which each site met or exceeded each pollutant's limit."""
    bands = read_table(spark, snapshot, "pollutant_bands")
    return compliance.limit_exceedances(read_stored_readings(spark, snapshot), bands)


def dominant_pollutant(spark: SparkSession, snapshot: str) -> DataFrame:
    """Derive each reading's AQI and dominant pollutant from the configured bands."""
    bands = read_table(spark, snapshot, "pollutant_bands")
    return compliance.dominant_pollutant(read_stored_readings(spark, snapshot), bands)


def monthly_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the exact monthly median and upper percentiles per site and pollutant."""
    return distributions.monthly_percentiles(read_stored_readings(spark, snapshot))


def approx_pollutant_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute approximate network-wide quantiles for each pollutant, per month and overall."""
    return quantiles.pollutant_quantiles(read_stored_readings(spark, snapshot))


def spike_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find outliers that are implausibly high for their site and month."""
    return distributions.spike_outliers(read_stored_readings(spark, snapshot))


def clipped_baselines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the baseline concentration per site and pollutant using sigma clipping."""
    return distributions.clipped_baselines(read_stored_readings(spark, snapshot))


def site_trends(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the PM2.5 trend at each site."""
    return trends.site_trends(read_stored_readings(spark, snapshot))


def level_shifts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the date of the strongest PM2.5 level shift at each site."""
    return trends.level_shifts(read_stored_readings(spark, snapshot))
