"""Nearest-neighbour fallback sites and imputation for outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import hour_start
from hazeline.functions.geo import has_valid_coordinates
from hazeline.lineage import checkpoint
from hazeline.operators.series import valid_values
from hazeline.schema import SITE
from hazeline.spatial.nearest import OTHER_SITE, nearest_neighbours

MIN_SHARED_HOURS = 24

# Keeps the inverse-variance weight finite when a neighbour has always matched exactly.
_MIN_VARIANCE = 1e-6


def nearest_sites(readings: DataFrame, count: int = 3) -> DataFrame:
    """Return each site's nearest neighbours with the mean absolute difference in hourly PM2.5."""
    pairs = _find_nearest_site_pairs(readings, count)
    pair_stats = (
        _explode_to_hours(_join_pair_daily_values(readings, pairs, "inner"))
        .groupBy(*SITE, *OTHER_SITE)
        .agg(
            F.count("value").alias("n_shared_hours"),
            F.avg(F.abs(F.col("value") - F.col("other_value"))).alias(
                "mean_abs_difference"
            ),
        )
    )
    return (
        pairs.join(pair_stats, [*SITE, *OTHER_SITE], "left")
        .select(*pairs.columns, "n_shared_hours", "mean_abs_difference")
        .fillna({"n_shared_hours": 0})
    )


def fill_from_neighbours(readings: DataFrame, count: int = 3) -> DataFrame:
    """Impute a site's missing hourly PM2.5 from the nearest neighbours with data for those hours.

    Unlike linear interpolation, this tracks weather changes through an outage of any length. Each
    neighbour is bias-corrected by the mean log difference and weighted by its inverse variance.
    A neighbour is used only between the first and last hour that both sites observed.
    """
    pair_window = Window.partitionBy(*SITE, *OTHER_SITE)
    log_diff = F.log1p("value") - F.log1p("other_value")
    shared_hour = F.when(F.isnotnull("value"), F.col("hour"))
    daily_values = _join_pair_daily_values(
        readings, _find_nearest_site_pairs(readings, count), "left"
    )
    estimates = _explode_to_hours(
        daily_values.repartition(*SITE, *OTHER_SITE)
    ).withColumns(
        {
            "level": F.log1p("other_value") + F.avg(log_diff).over(pair_window),
            "weight": 1 / (F.var_pop(log_diff).over(pair_window) + _MIN_VARIANCE),
            "n_shared": F.count("value").over(pair_window),
            "first_shared": F.min(shared_hour).over(pair_window),
            "last_shared": F.max(shared_hour).over(pair_window),
        }
    )
    return (
        estimates.filter("value IS NULL AND hour BETWEEN first_shared AND last_shared")
        .filter(F.col("n_shared") >= MIN_SHARED_HOURS)
        .groupBy(*SITE, hour_start(F.col("hour")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_stand_ins"),
            F.expr("expm1(greatest(sum(weight * level) / sum(weight), 0)) AS pm25"),
        )
    )


def _find_nearest_site_pairs(readings: DataFrame, count: int) -> DataFrame:
    sites = readings.filter(has_valid_coordinates()).select(*SITE).distinct()
    return checkpoint(nearest_neighbours(sites, count))


def _join_pair_daily_values(
    readings: DataFrame, pairs: DataFrame, how: str
) -> DataFrame:
    """Join the neighbour's ``other_values`` to the site's ``values`` for each pair and day.

    Packing each day into one row avoids shuffling a pair's four coordinates with every hour.
    """
    site_values = _collect_hourly_means_by_day(readings.filter(has_valid_coordinates()))
    neighbour_values = site_values.toDF(*OTHER_SITE, "day", "other_values").hint(
        "merge"
    )
    pair_values = pairs.select(*SITE, *OTHER_SITE).join(
        neighbour_values, list(OTHER_SITE)
    )
    return pair_values.join(site_values.hint("merge"), [*SITE, "day"], how)


def _collect_hourly_means_by_day(readings: DataFrame) -> DataFrame:
    """Collect the 24 hourly PM2.5 means into a ``values`` array per site and epoch ``day``.

    A site has at most one reading per second, so it is safe to shuffle a day before aggregating.
    """
    day = F.unix_date(F.col("ts_local").cast("date"))
    hour = F.hour("ts_local").alias("hour")
    valid_readings = valid_values(readings, "pm25_ugm3").filter(day.isNotNull())
    keyed_readings = valid_readings.select(
        *SITE, day.alias("day"), hour, "value", F.hash(*SITE, day).alias("share")
    )
    hourly_means = [
        F.avg(F.when(F.col("hour") == n, F.col("value"))) for n in range(24)
    ]
    by_site_day = keyed_readings.repartition("share").groupBy("share", *SITE, "day")
    return by_site_day.agg(F.array(*hourly_means).alias("values")).drop("share")


def _explode_to_hours(daily_values: DataFrame) -> DataFrame:
    """Explode to one row per epoch ``hour`` with an ``other_value``; ``value`` may be null."""
    exploded = daily_values.select(
        "*", F.posexplode("other_values").alias("n", "other_value")
    )
    return exploded.filter("other_value IS NOT NULL").selectExpr(
        *SITE,
        *OTHER_SITE,
        "day * 24 + n AS hour",
        "other_value",
        "`values`[n] AS value"
    )
