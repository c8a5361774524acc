"""Rolling means, hourly resampling and poor air quality episodes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.clock import hours_since_epoch, hour_start
from hazeline.functions.values import valid_amount
from hazeline.operators.series import (
    SITE_DAY,
    hourly_values,
    streak_id,
    with_local_date,
)
from hazeline.schema import KEY, POOR_LEVELS, SITE

# Rolling window length in hours per pollutant. Each length must divide 24 evenly.
ROLLING_HOURS = {"pm25": 24, "o3": 8}


def rolling_means(readings: DataFrame) -> DataFrame:
    """Compute trailing PM2.5 and ozone counts and means for each reading, by wall-clock time.

    A sliding frame would put a whole site in one task and recompute the sum for every row.
    Instead, time is split into blocks of the window length, so each window covers a prefix of
    the current block and a suffix of the previous one. Copying each value one block forward
    turns both parts into running sums within a site-day partition. Nothing is subtracted, so
    an extreme value does not cause precision loss in later means.
    """
    names = list(ROLLING_HOURS)
    cleaned = readings.select(
        *KEY, *[valid_amount(f"{name}_ugm3").alias(name) for name in names]
    )
    copies = [f"true, ts_local, {', '.join(names)}"] + [
        f"false, ts_local + INTERVAL {hours} HOURS, "
        + ", ".join(other if other == name else "double(NULL)" for other in names)
        for name, hours in ROLLING_HOURS.items()
    ]
    stack_expr = f"stack({len(copies)}, {', '.join(copies)}) AS (own, ts_local, {', '.join(names)})"
    stacked = with_local_date(cleaned.selectExpr(*SITE, stack_expr))

    running_window = Window.partitionBy(*SITE_DAY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Sort latest first. On ties, originals precede shifted copies, which are outside the window.
    reverse_window = running_window.orderBy(F.desc("ts_local"), F.desc("own"))
    previous = {
        f"{name}_before": _block_totals(
            F.when(~F.col("own"), F.col(name)), hours, reverse_window
        )
        for name, hours in ROLLING_HOURS.items()
    }
    current = {
        f"{name}_within": _block_totals(
            F.col(name), hours, running_window.orderBy("ts_local")
        )
        for name, hours in ROLLING_HOURS.items()
    }
    metrics = []
    for name, hours in ROLLING_HOURS.items():
        count, total = (
            F.expr(f"{name}_before.{f} + {name}_within.{f}") for f in ("n", "sum")
        )
        metrics += [
            count.alias(f"n_{name}"),
            F.try_divide(total, count).alias(f"{name}_{hours}h"),
        ]
    with_hour = stacked.withColumn("hour", F.hour("ts_local"))
    return (
        with_hour.withColumns(previous)
        .filter("own")
        .withColumns(current)
        .select(*KEY, *metrics)
    )


def _block_totals(value: Column, block_hours: int, window: WindowSpec) -> Column:
    """Return an ``(n, sum)`` struct over the window's values in the current row's time block."""
    totals = []
    for start_hour in range(0, 24, block_hours):
        in_block = F.col("hour").between(start_hour, start_hour + block_hours - 1)
        n, total = (
            agg_fn(F.when(in_block, value)).over(window) for agg_fn in (F.count, F.sum)
        )
        block_stats = F.struct(n.alias("n"), F.coalesce(total, F.lit(0.0)).alias("sum"))
        totals.append(F.when(in_block, block_stats))
    return F.coalesce(*totals)


def fill_hourly_series(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample PM2.5 hourly over each site's time range, linearly interpolating short gaps."""
    site_window = Window.partitionBy(*SITE).orderBy("hour")
    hours_to_next = F.coalesce(
        F.lead("hour").over(site_window) - F.col("hour"), F.lit(1)
    )
    observed = hourly_values(readings).withColumns(
        {"span": hours_to_next, "next_value": F.lead("value").over(site_window)}
    )
    step = F.col("step")
    span = F.col("span")
    value = F.col("value")
    resampled = observed.withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
    is_short_gap = span - 1 <= max_gap_hours
    interpolated = value + (F.col("next_value") - value) * step / span
    origin = (
        F.when(step == 0, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return resampled.select(
        *SITE,
        hour_start(F.col("hour") + step).alias("hour_start"),
        F.when(step == 0, value).when(is_short_gap, interpolated).alias("pm25"),
        origin.alias("origin"),
    )


def poor_air_episodes(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find each site's runs of consecutive wall-clock hours with a Poor or Very Poor AQI."""
    poor_hours = (
        readings.filter(F.col("aqi").isin(*POOR_LEVELS))
        .groupBy(*SITE, hours_since_epoch(F.col("ts_local")).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.max("aqi").alias("aqi"),
            F.max(valid_amount("pm25_ugm3")).alias("pm25"),
        )
    )
    episodes = (
        poor_hours.withColumn("episode", streak_id(SITE, F.col("hour")))
        .groupBy(*SITE, "episode")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.sum("n").alias("n_readings"),
            F.max("aqi").alias("peak_aqi"),
            F.max("pm25").alias("peak_pm25"),
        )
    )
    return episodes.filter(F.col("n_hours") >= min_hours).drop("episode")
