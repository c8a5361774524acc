"""Spatial queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.snapshot import read_table, read_stored_readings
from hazeline.spatial import locations, maps, neighbourhood, stand_ins, travel


def daily_grid_map(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a daily PM2.5 heat map at three grid resolutions."""
    return maps.daily_grid_map(read_stored_readings(spark, snapshot))


def smog_events(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find regional smog events: connected areas of poor air quality over one or more days."""
    return maps.smog_events(read_stored_readings(spark, snapshot))


def match_sites_to_locations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match each site to its requested location, allowing for the API's coordinate rounding."""
    locations_df = read_table(spark, snapshot, "locations")
    return locations.match_sites(read_stored_readings(spark, snapshot), locations_df)


def merge_nearby_locations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster locations within 500 metres of each other so each group needs only one request."""
    return locations.merge_nearby(read_table(spark, snapshot, "locations"))


def nearest_sites(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find each site's three nearest neighbours, for use as fallbacks during an outage."""
    return stand_ins.nearest_sites(read_stored_readings(spark, snapshot))


def fill_from_neighbours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Impute each site's missing hourly PM2.5 values from its nearest neighbours."""
    return stand_ins.fill_from_neighbours(read_stored_readings(spark, snapshot))


def neighbour_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each site's daily PM2.5 with its neighbours' to detect local sources and bias."""
    return neighbourhood.neighbour_check(read_stored_readings(spark, snapshot))


def pollution_travel_lags(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the PM2.5 lag in hours between nearby grid cells, for early warning."""
    return travel.travel_lags(read_stored_readings(spark, snapshot))
