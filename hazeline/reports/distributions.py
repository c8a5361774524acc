"""Exact percentiles, spike detection and baseline levels for each site.

These need all values of a group, or many passes over them. Groups are counted first: those that
fit in one task are shuffled once and processed there. The few skewed groups are reduced to value
counts and processed across multiple tasks, with the same result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.functions.evaluation import with_pushdown_barrier
from hazeline.functions.values import valid_amount
from hazeline.lineage import checkpoint
from hazeline.operators.ranking import (
    count_values,
    medians,
    nearest_rank,
    values_at_ranks,
)
from hazeline.operators.series import unpivot_valid_amounts
from hazeline.operators.skew import GROUP_ROWS, join_lookup, split_skewed_groups
from hazeline.schema import KEY, POLLUTANTS, SITE

PERCENTILES = {"p50": 50, "p90": 90, "p98": 98, "max_value": 100}
MIN_VALUES = 24

# This factor makes the median absolute deviation of normal data equal its standard deviation.
MAD_SCALE = 1.4826
SPIKE_SCORE = 5

CLIP_DEVIATIONS = 3
CLIP_TOLERANCE = 1e-9
MAX_CLIP_PASSES = 10

# Squaring values above _HUGE could overflow, so their groups are scaled down by _HUGE_UNIT first.
_HUGE, _HUGE_UNIT = 1e140, 2.0**600

_SITE_MONTH = [*SITE, "month_start"]


def _valid_by_month(readings: DataFrame) -> DataFrame:
    month_start = F.trunc(F.col("ts_local").cast("date"), "month").alias("month_start")
    return readings.select(
        *KEY, month_start, *[valid_amount(p).alias(p) for p in POLLUTANTS]
    )


def monthly_percentiles(readings: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Compute the value count and nearest-rank percentiles per site, month and pollutant."""
    ranks = {name: nearest_rank(percent) for name, percent in PERCENTILES.items()}
    non_skewed, skewed = split_skewed_groups(
        _valid_by_month(readings), _SITE_MONTH, "ts_local", group_rows
    )

    sorted_values = non_skewed.groupBy(*_SITE_MONTH).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in POLLUTANTS]
    )
    n_values = F.size("sorted").cast("long")
    result = (
        sorted_values.unpivot(_SITE_MONTH, None, "pollutant", "sorted")
        .where(n_values > 0)
        .select(
            *_SITE_MONTH,
            "pollutant",
            n_values.alias("n_values"),
            *[
                F.element_at("sorted", rank(n_values).cast("int")).alias(name)
                for name, rank in ranks.items()
            ],
        )
    )
    if skewed is None:
        return result
    group_keys = [*_SITE_MONTH, "pollutant"]
    value_counts = count_values(unpivot_valid_amounts(skewed, _SITE_MONTH), group_keys)
    return result.unionByName(values_at_ranks(value_counts, group_keys, ranks))


def spike_outliers(readings: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Find values far above their site's monthly median, using a MAD-based robust z-score."""
    non_skewed, skewed = split_skewed_groups(
        _valid_by_month(readings), _SITE_MONTH, "ts_local", group_rows
    )
    candidates = _with_mad_per_group(non_skewed)
    if skewed is not None:
        candidates = candidates.unionByName(_with_mad_distributed(skewed))
    score = F.try_divide(
        F.col("value") - F.col("group_median"), MAD_SCALE * F.col("mad")
    )
    return candidates.where(score > SPIKE_SCORE).select(
        *KEY,
        "pollutant",
        F.col("value").alias("value_ugm3"),
        "group_median",
        score.alias("score"),
    )


def _with_mad_per_group(readings: DataFrame) -> DataFrame:
    """Add ``group_median`` and ``mad`` to each value, using one sorted array per group."""

    def build_median_sql(array_col: str) -> str:
        return f"{array_col}[(size({array_col}) - 1) div 2] / 2 + {array_col}[size({array_col}) div 2] / 2"

    site_months = readings.groupBy(*_SITE_MONTH).agg(
        F.collect_list(F.struct("ts_local", *POLLUTANTS)).alias("readings")
    )
    stack_args = ", ".join(f"'{name}', readings.{name}" for name in POLLUTANTS)
    groups = (
        site_months.selectExpr(
            *SITE,
            "readings.ts_local AS times",
            f"stack({len(POLLUTANTS)}, {stack_args}) AS (pollutant, amounts)",
        )
        .withColumn(
            "sorted", with_pushdown_barrier(F.sort_array(F.array_compact("amounts")))
        )
        .where(F.size("sorted") >= MIN_VALUES)
        .withColumn("group_median", F.expr(build_median_sql("sorted")))
    )
    deviations = F.transform(
        "sorted", lambda value: F.abs(value - F.col("group_median"))
    )
    return (
        groups.withColumn("deviations", F.sort_array(deviations))
        .withColumn("mad", F.expr(build_median_sql("deviations")))
        .select(
            *SITE,
            "pollutant",
            "group_median",
            "mad",
            F.inline(F.arrays_zip("times", "amounts")).alias("ts_local", "value"),
        )
    )


def _with_mad_distributed(readings: DataFrame) -> DataFrame:
    """Add ``group_median`` and ``mad`` to each value, using value counts for groups of any size."""
    group_keys = [*_SITE_MONTH, "pollutant"]
    values = unpivot_valid_amounts(readings, [*_SITE_MONTH, "ts_local"])
    value_counts = count_values(values, group_keys)
    eligible_groups = medians(value_counts, group_keys).where(
        F.col("n_values") >= MIN_VALUES
    )
    group_medians = eligible_groups.select(
        *group_keys, F.col("median").alias("group_median")
    )
    deviations = join_lookup(
        value_counts, group_medians, group_keys, "value"
    ).withColumn("value", F.abs(F.col("value") - F.col("group_median")))
    group_mads = medians(deviations, group_medians.columns).withColumnRenamed(
        "median", "mad"
    )
    return join_lookup(values, group_mads, group_keys, "ts_local").drop(
        "month_start", "n_values"
    )


def clipped_baselines(readings: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Compute the baseline level per site and pollutant using iterative sigma clipping."""
    valid_readings = _valid_by_month(readings).drop("month_start")
    non_skewed, skewed = split_skewed_groups(
        valid_readings, SITE, "ts_local", group_rows
    )
    result = _sigma_clip_per_group(non_skewed)
    return (
        result
        if skewed is None
        else result.unionByName(_sigma_clip_distributed(skewed))
    )


def _sigma_clip_per_group(readings: DataFrame) -> DataFrame:
    schema = DataType.fromDDL(
        "lat DOUBLE, lon DOUBLE, pollutant STRING, n_values BIGINT, n_rounds INT, n_kept BIGINT,"
        " baseline DOUBLE, max_kept DOUBLE"
    )
    arrow_schema = to_arrow_schema(schema)

    def sigma_clip(key: tuple, amounts: pa.Table) -> pa.Table:
        site = [coordinate.as_py() for coordinate in key]
        rows = []
        for name in POLLUTANTS:
            values = amounts[name].to_numpy()
            inliers = values = values[~np.isnan(values)]
            if len(values) < MIN_VALUES:
                continue
            for n_passes in range(MAX_CLIP_PASSES + 1):
                scale = _HUGE_UNIT if inliers.max() > _HUGE else 1.0
                mean = (inliers / scale).mean()
                stddev = (inliers / scale).std(ddof=1)
                threshold = CLIP_DEVIATIONS * stddev + CLIP_TOLERANCE / scale
                is_outlier = np.abs(inliers / scale - mean) > threshold
                if n_passes == MAX_CLIP_PASSES or not is_outlier.any():
                    break
                inliers = inliers[~is_outlier]
            rows.append(
                (
                    *site,
                    name,
                    len(values),
                    n_passes,
                    len(inliers),
                    mean * scale,
                    inliers.max(),
                )
            )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return pa.Table.from_pylist(records, arrow_schema)

    return readings.drop("ts_local").groupBy(*SITE).applyInArrow(sigma_clip, schema)


def _sigma_clip_distributed(readings: DataFrame) -> DataFrame:
    """Apply sigma clipping to groups that are too large for one task.

    The inliers always form an interval, so each pass is one aggregation within its bounds. Values
    are centred on the group's median before summing to keep the variance numerically stable.
    """
    group_keys = [*SITE, "pollutant"]
    value_counts = count_values(unpivot_valid_amounts(readings, SITE), group_keys)
    state = (
        medians(value_counts, group_keys)
        .where(F.col("n_values") >= MIN_VALUES)
        .withColumns(
            {"n_rounds": F.lit(0), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
        )
    )
    state_cols = state.columns
    frequency, n = F.col("copies"), F.sum("copies")

    def compute_moments(scale: float) -> Column:
        offset = (F.col("value") - F.col("median")) / scale
        total = F.sum(frequency * offset)
        sum_squares = F.sum(frequency * offset * offset)
        return F.struct(
            (F.col("median") + total / n * scale).alias("baseline"),
            (
                F.sqrt(F.try_divide(sum_squares - total * total / n, n - 1)) * scale
            ).alias("deviation"),
        )

    moments = F.when(F.max("value") > _HUGE, compute_moments(_HUGE_UNIT)).otherwise(
        compute_moments(1.0)
    )
    threshold = CLIP_DEVIATIONS * F.col("deviation") + CLIP_TOLERANCE
    lower_bound = F.col("baseline") - threshold
    upper_bound = F.col("baseline") + threshold
    has_outliers = ~F.isnan(threshold) & (
        (F.col("min_kept") < lower_bound) | (F.col("max_kept") > upper_bound)
    )

    for n_passes in range(MAX_CLIP_PASSES + 1):
        inliers = join_lookup(value_counts, state, group_keys, "value").where(
            "value BETWEEN low AND high"
        )
        summary = checkpoint(
            inliers.groupBy(*state_cols).agg(
                n.alias("n_kept"),
                moments["baseline"].alias("baseline"),
                F.max("value").alias("max_kept"),
                F.min("value").alias("min_kept"),
                moments["deviation"].alias("deviation"),
            )
        )
        if n_passes == MAX_CLIP_PASSES or summary.where(has_outliers).isEmpty():
            break
        state_updates = {
            "n_rounds": F.col("n_rounds") + has_outliers.cast("int"),
            "low": F.greatest("low", F.when(has_outliers, lower_bound)),
            "high": F.least("high", F.when(has_outliers, upper_bound)),
        }
        state = summary.withColumns(state_updates).select(*state_cols)
    return summary.drop("median", "low", "high", "min_kept", "deviation")
