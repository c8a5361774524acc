"""Per-site time series aggregations.

A site that reports every second can heavily skew the data. These aggregations pre-aggregate before
the shuffle and produce at most one row per site and hour or day. The date range then bounds each
site's row count, which makes it safe to use a window partitioned by site.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import hours_since_epoch
from hazeline.functions.values import is_valid_amount, valid_amount, valid_aqi
from hazeline.schema import POLLUTANTS, SITE

SITE_DAY = (*SITE, "local_date")

# Minimum number of hourly values for a daily mean to be representative.
MIN_HOURS_PER_DAY = 18


def with_local_date(readings: DataFrame) -> DataFrame:
    """Derive ``local_date`` from ``ts_local``, since the stored day string may be wrong."""
    return readings.withColumn("local_date", F.col("ts_local").cast("date"))


def valid_values(readings: DataFrame, pollutant: str) -> DataFrame:
    """Keep the readings with a valid concentration of ``pollutant`` and add it as ``value``."""
    return readings.withColumn("value", F.col(pollutant)).filter(
        is_valid_amount(pollutant)
    )


def hourly_values(readings: DataFrame, pollutant: str = "pm25_ugm3") -> DataFrame:
    """Average valid concentrations as ``value`` per site and ``hour`` (local hours since epoch)."""
    hour = hours_since_epoch(F.col("ts_local")).alias("hour")
    return (
        valid_values(readings, pollutant)
        .groupBy(*SITE, hour)
        .agg(F.avg("value").alias("value"))
    )


def daily_values(readings: DataFrame, pollutant: str = "pm25_ugm3") -> DataFrame:
    """Average valid concentrations as ``value`` per site and ``local_date``."""
    dated_df = with_local_date(valid_values(readings, pollutant))
    return dated_df.groupBy(*SITE_DAY).agg(F.avg("value").alias("value"))


def representative_days(readings: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Return ``n_hours`` and ``day_mean`` per site, date and pollutant with enough hourly values."""
    hourly_df = (
        with_local_date(readings)
        .groupBy(*SITE_DAY, F.hour("ts_local"))
        .agg(*[F.avg(valid_amount(name)).alias(name) for name in pollutants])
    )
    daily_df = hourly_df.groupBy(*SITE_DAY).agg(
        *[
            F.expr(f"(count({p}) AS n_hours, avg({p}) AS day_mean) AS {p}")
            for p in pollutants
        ]
    )
    unpivoted_df = daily_df.unpivot(list(SITE_DAY), None, "pollutant", "day")
    daily_stats = unpivoted_df.select(*SITE_DAY, "pollutant", "day.*")
    return daily_stats.filter(F.col("n_hours") >= MIN_HOURS_PER_DAY)


def daily_aggregates() -> list[Column]:
    """Return the daily summary aggregates: reading count, maximum AQI and mean PM2.5."""
    return [
        F.count("*").alias("n_readings"),
        F.max(valid_aqi()).cast("int").alias("max_aqi"),
        F.avg(valid_amount("pm25_ugm3")).alias("mean_pm25"),
    ]


def streak_id(keys: Sequence[str], step: Column) -> Column:
    """Return an ID shared by a key's rows with consecutive ``step`` values (gaps and islands).

    The ``step`` values must be distinct integers within each key.
    """
    return step - F.row_number().over(Window.partitionBy(*keys).orderBy(step))


def unpivot_valid_amounts(readings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per reading and ``pollutant`` that has a valid ``value``."""
    unpivoted_df = readings.unpivot(
        list(id_cols), list(POLLUTANTS), "pollutant", "value"
    )
    return unpivoted_df.filter(is_valid_amount("value"))
