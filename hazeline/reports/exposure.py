"""Exposure metrics used in health guidelines: 8-hour ozone means and the PM2.5 nowcast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import hour_start
from hazeline.operators.series import SITE_DAY, hourly_values
from hazeline.schema import SITE

# An 8-hour mean needs six hourly values, and a day is complete with 18 such means.
OZONE_HOURS = 8
MIN_OZONE_HOURS = 6
MIN_OZONE_MEANS = 18

# The nowcast looks back 12 hours, and each hour has at least half the weight of the next.
NOWCAST_HOURS = 12
MIN_NOWCAST_WEIGHT = 0.5


def ozone_daily_peaks(readings: DataFrame) -> DataFrame:
    """Compute each site-day's maximum 8-hour rolling ozone mean, the metric ozone targets use.

    Each mean is assigned to the date of its last hour, even if that hour has no reading.
    """
    site_window = Window.partitionBy(*SITE).orderBy("hour")
    hour, step = F.col("hour"), F.col("step")
    gap_hours = F.lead(hour).over(site_window) - hour - 1
    padded_hours = (
        hourly_values(readings, "o3_ugm3")
        .withColumn("spare", F.least(gap_hours, F.lit(OZONE_HOURS - MIN_OZONE_HOURS)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "spare")))
        .withColumns({"hour": hour + step, "value": F.when(step == 0, F.col("value"))})
    )
    rolling_window = site_window.rangeBetween(1 - OZONE_HOURS, 0)
    rolling_means = padded_hours.select(
        *SITE,
        hour_start(hour).cast("date").alias("local_date"),
        F.count("value").over(rolling_window).alias("n"),
        F.avg("value").over(rolling_window).alias("mean"),
    )
    site_days = rolling_means.filter(F.col("n") >= MIN_OZONE_HOURS).groupBy(*SITE_DAY)
    return site_days.agg(
        F.count("*").alias("n_means"),
        F.max("mean").alias("peak_o3_8h"),
        (F.count("*") >= MIN_OZONE_MEANS).alias("complete"),
    )


def nowcast_pm25(readings: DataFrame) -> DataFrame:
    """Compute the PM2.5 nowcast, a responsive proxy for the daily mean, for each observed hour.

    Earlier values decay by a factor of ``weight`` per hour, the ratio of the recent minimum to the
    maximum: stable concentrations give a simple mean, while changing ones favour the latest hours.
    At least one of the two preceding hours must also have a value.
    """
    site_window = Window.partitionBy(*SITE).orderBy("hour")
    rolling_window = site_window.rangeBetween(1 - NOWCAST_HOURS, 0)
    min_max_ratio = F.try_divide(
        F.min("value").over(rolling_window), F.max("value").over(rolling_window)
    )
    hourly = hourly_values(readings).withColumns(
        {
            "weight": F.greatest(
                F.coalesce(min_max_ratio, F.lit(1.0)), F.lit(MIN_NOWCAST_WEIGHT)
            ),
            "recent": F.collect_list(F.struct("hour", "value")).over(rolling_window),
            "pause": F.col("hour") - F.lag("hour").over(site_window),
        }
    )
    weighted_sum_sql = (
        "aggregate(recent, 0D, (total, r) -> total + pow(weight, hour - r.hour) * {})"
    )
    return hourly.filter("pause <= 2").select(
        *SITE,
        hour_start(F.col("hour")).alias("hour_start"),
        F.col("value").alias("pm25"),
        "weight",
        (
            F.expr(weighted_sum_sql.format("r.value"))
            / F.expr(weighted_sum_sql.format(1))
        ).alias("nowcast_pm25"),
    )
