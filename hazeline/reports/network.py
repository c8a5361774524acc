"""Detect multi-site outages and drift, which indicate a service or load fault, not a site fault."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import hours_since_epoch, hour_start, occurs_in
from hazeline.functions.geo import grid_cell_index, has_valid_coordinates
from hazeline.functions.values import valid_amount
from hazeline.operators.series import (
    SITE_DAY,
    streak_id,
    unpivot_valid_amounts,
    with_local_date,
)
from hazeline.schema import LOCAL_ZONE, POLLUTANTS, SITE

BINS_PER_DOUBLING = 8
BASELINE_DAYS = 14

_REGION = ["cell_y", "cell_x"]


def regional_outages(
    readings: DataFrame, min_sites: int = 3, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find consecutive hours in which most active sites in a one-degree grid cell have no data.

    A site is active from its first reading to its last, and at least ``min_sites`` must be missing.
    Site-hours are aggregated into counters per cell, which avoids pairwise site comparisons.
    """
    hour = F.col("hour")
    site_window = Window.partitionBy(*SITE).orderBy(hour)
    region_window = Window.partitionBy(*_REGION).orderBy(hour)
    site_hours = readings.filter(has_valid_coordinates()).select(
        *SITE, hours_since_epoch(F.col("ts_local")).alias("hour")
    )
    flagged = site_hours.distinct().select(
        *[
            grid_cell_index(name, 1).alias(cell)
            for name, cell in zip(SITE, _REGION, strict=True)
        ],
        hour,
        F.lag(hour).over(site_window).isNull().alias("starts"),
        F.lead(hour).over(site_window).isNull().alias("ends"),
    )
    hourly_counts = flagged.groupBy(*_REGION, hour).agg(
        F.count("*").alias("heard"),
        *[F.count_if(name).alias(name) for name in ("starts", "ends")],
    )

    # Fill in the hours with no readings at all between each observed hour and the next.
    hour_ranges = hourly_counts.withColumns(
        {
            "staying": F.sum(F.col("starts") - F.col("ends")).over(region_window),
            "until": F.coalesce(F.lead(hour).over(region_window) - 1, hour),
        }
    )
    region_hours = hour_ranges.selectExpr(
        *_REGION,
        "staying",
        "ends",
        "heard",
        "posexplode(sequence(hour, until)) AS (step, hour)",
    ).selectExpr(
        *_REGION,
        "hour",
        "staying + IF(step = 0, ends, 0) AS active",
        "staying + IF(step = 0, ends - heard, 0) AS silent",
    )
    n_missing = F.col("silent")
    outage_hours = region_hours.filter(
        (n_missing >= min_sites)
        & (2 * n_missing > F.col("active"))
        & occurs_in(hour_start(hour), zone)
    )
    outages = outage_hours.withColumn("outage", streak_id(_REGION, hour)).groupBy(
        *_REGION, "outage"
    )
    return outages.agg(
        hour_start(F.min(hour)).alias("first_hour"),
        hour_start(F.max(hour)).alias("last_hour"),
        F.max("active").alias("n_sites"),
        F.sum(n_missing).alias("n_silent_hours"),
    ).drop("outage")


def daily_value_drift(
    readings: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Measure the drift of each date's site means from those of the preceding days, per pollutant.

    ``distance`` is the Kolmogorov-Smirnov distance (0 to 1) between the two binned distributions,
    and ``level_ratio`` compares their geometric means. A unit change gives a distance near 1. Only
    small histograms are compared, and sites are weighted equally regardless of reporting frequency.
    """
    daily_means = (
        with_local_date(readings)
        .groupBy(*SITE_DAY)
        .agg(*[F.avg(valid_amount(name)).alias(name) for name in POLLUTANTS])
    )
    group_keys = ["local_date", "pollutant"]
    log_value = F.log2(1 + F.col("value"))
    histograms = (
        unpivot_valid_amounts(daily_means, ["local_date"])
        .groupBy(*group_keys, F.floor(log_value * BINS_PER_DOUBLING).alias("bin"))
        .agg(F.count("*").alias("n"), F.sum(log_value).alias("level"))
    )
    exploded = histograms.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    bins = (
        exploded.withColumn("local_date", F.date_add("local_date", "age"))
        .groupBy(*group_keys, "bin")
        .agg(
            *[
                F.expr(f"sum(IF(age = 0, {name}, 0)) AS {name}")
                for name in ("n", "level")
            ],
            *[
                F.expr(f"sum(IF(age > 0, {name}, 0)) AS old_{name}")
                for name in ("n", "level")
            ],
        )
    )
    group_window = Window.partitionBy(*group_keys)
    current_cdf, baseline_cdf = (
        F.try_divide(
            F.sum(name).over(group_window.orderBy("bin")),
            F.sum(name).over(group_window),
        )
        for name in ("n", "old_n")
    )
    cdf_diffs = bins.withColumn("gap", F.abs(current_cdf - baseline_cdf)).filter(
        "gap IS NOT NULL"
    )
    return cdf_diffs.groupBy(*group_keys).agg(
        F.sum("n").alias("n_sites"),
        F.sum("old_n").alias("n_baseline"),
        F.max("gap").alias("distance"),
        F.expr(
            "pow(2, sum(level) / sum(n) - sum(old_level) / sum(old_n)) AS level_ratio"
        ),
    )
