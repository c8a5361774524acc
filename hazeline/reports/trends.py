"""Trends and level shifts in each site's daily PM2.5."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.dedup import first_per_key
from hazeline.operators.series import daily_values
from hazeline.operators.skew import spread
from hazeline.schema import SITE

# Daily values within this tolerance of each other are treated as equal.
LEVEL_TOLERANCE = 1e-9


def level_shifts(readings: DataFrame, min_side_days: int = 5) -> DataFrame:
    """Find the change point that best splits each site's daily values into two mean levels."""
    site_window = Window.partitionBy(*SITE)
    frame_start = Window.unboundedPreceding
    before_window = site_window.orderBy("local_date").rowsBetween(frame_start, -1)
    after_window = site_window.orderBy(F.desc("local_date")).rowsBetween(frame_start, 0)
    splits = daily_values(readings).select(
        *SITE,
        F.col("local_date").alias("shift_date"),
        F.count("value").over(before_window).alias("n_before"),
        F.count("value").over(after_window).alias("n_after"),
        F.avg("value").over(before_window).alias("mean_before"),
        F.avg("value").over(after_window).alias("mean_after"),
    )
    gain = F.expr(
        "n_before * n_after / (n_before + n_after) * pow(mean_after - mean_before, 2)"
    )
    scored = splits.where(F.least("n_before", "n_after") >= min_side_days).withColumn(
        "gain", gain
    )
    return first_per_key(scored, SITE, [F.round("gain", 6).desc(), "shift_date"])


def site_trends(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute each site's Theil-Sen slope and count its rising and falling pairs of days."""
    point = F.struct(F.unix_date("local_date").alias("day"), "value")
    site_series = (
        daily_values(readings)
        .groupBy(*SITE)
        .agg(
            F.count("*").alias("n_days"),
            F.sort_array(F.collect_list(point)).alias("days"),
        )
        .where(F.col("n_days") >= min_days)
    )
    fitted = spread(site_series, *SITE).withColumn(
        "trend", _theil_sen()("days.day", "days.value")
    )
    return fitted.select(*SITE, "n_days", "trend.*")


def _theil_sen() -> Callable[..., Column]:
    """Build a pandas UDF that computes the exact median of a series' pairwise slopes.

    A series has at most one value per day, so a year's slopes fit in a small array and are
    never exploded into rows.
    """

    def fit(days: np.ndarray, values: np.ndarray) -> tuple[float, int, int]:
        start_idx, end_idx = np.triu_indices(len(days), 1)
        diffs = values[end_idx] - values[start_idx]
        median_idx = [(len(diffs) - 1) // 2, len(diffs) // 2]
        low, high = np.partition(diffs / (days[end_idx] - days[start_idx]), median_idx)[
            median_idx
        ]
        return (
            low / 2 + high / 2,
            (diffs > LEVEL_TOLERANCE).sum(),
            (diffs < -LEVEL_TOLERANCE).sum(),
        )

    @F.pandas_udf("slope_per_day DOUBLE, n_rising BIGINT, n_falling BIGINT")
    def theil_sen(days: pd.Series, values: pd.Series) -> pd.DataFrame:
        columns = ["slope_per_day", "n_rising", "n_falling"]
        return pd.DataFrame(map(fit, days, values), columns=columns)

    return theil_sen
