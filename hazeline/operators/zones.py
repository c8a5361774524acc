"""Readings in each site's time zone, keyed by Unix timestamp to preserve repeated DST hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import timestamp_ntz_to_seconds, format_day, local_clock
from hazeline.operators.cleaning import clean_values
from hazeline.operators.constraints import all_not_null
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.operators.documents import get_keyed_readings
from hazeline.operators.skew import join_lookup
from hazeline.schema import LOCAL_ZONE, MEASURES, POLLUTANTS, SITE

# IANA aliases that the JVM does not list, mapped to equivalent time zones.
_UNLISTED_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def deduplicate_locations(locations: DataFrame, *columns: str) -> DataFrame:
    """Return each site with the given columns from its row with the lowest ``location_id``."""
    sites = locations.filter(all_not_null(*SITE)).select("location_id", *SITE, *columns)
    return first_per_key(sites, SITE, ["location_id"]).drop("location_id")


def zone_names(spark: SparkSession) -> list[str]:
    """Return the supported IANA time zone names, including aliases."""
    zone_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString()[1:-1].split(", ")
    )
    return [name for name in zone_ids if not name.startswith("SystemV/")] + [
        *_UNLISTED_ALIASES
    ]


def clean_in_site_zones(
    documents: DataFrame, locations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one cleaned reading per site and Unix timestamp, in the site's time zone.

    Sites with a missing or unsupported time zone fall back to ``zone``.
    """
    supported_zones = ", ".join(
        f"'{name}'" for name in zone_names(documents.sparkSession)
    )
    site_zones = deduplicate_locations(locations, "time_zone").filter(
        f"time_zone IN ({supported_zones})"
    )
    readings = first_per_key(
        clean_values(get_keyed_readings(documents)).select(
            *SITE, "dt", "landed_at", *MEASURES
        ),
        [*SITE, "dt"],
        precedence_order(["landed_at"], MEASURES),
    )
    localized_df = (
        join_lookup(readings, site_zones, SITE, "dt", "left")
        .fillna({"time_zone": zone})
        .withColumn("rules", F.col("time_zone"))
        .replace(_UNLISTED_ALIASES, subset=["rules"])
        .withColumn("ts_local", local_clock(F.col("dt"), F.col("rules")))
    )
    offset_seconds = timestamp_ntz_to_seconds(F.col("ts_local")) - F.col("dt")
    return localized_df.select(
        *SITE,
        "dt",
        "time_zone",
        "ts_local",
        format_day(F.col("ts_local")).alias("day_local"),
        (offset_seconds / 60).cast("int").alias("offset_minutes"),
        F.col("aqi").cast("int"),
        *POLLUTANTS,
    )
