"""Compare each site's daily PM2.5 with an inverse-distance-weighted estimate from nearby sites."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    has_valid_coordinates,
    to_cartesian_km,
)
from hazeline.lineage import checkpoint
from hazeline.operators.series import SITE_DAY, daily_values
from hazeline.operators.skew import join_lookup
from hazeline.schema import SITE
from hazeline.spatial.cells import CELL, is_home_cell, explode_nearby_cells

# Distances are clamped to this minimum to cap the weight of very close neighbours.
MIN_DISTANCE_KM = 0.1

# Approximate number of sites per block; a task compares two blocks at a time.
BLOCK_SITES = 1000

_AREA = [*CELL, "month"]


def neighbour_check(
    readings: DataFrame, within_km: float = 25.0, block_sites: int = BLOCK_SITES
) -> DataFrame:
    """Return the observed value, neighbour estimate and their ratio for each site and date.

    Site pairs are never materialised as rows. Each site's monthly series is packed into one row
    and replicated to nearby cells, where matrix multiplication yields the weighted sums for all
    its dates. Dense cells are split into blocks, and each block pair is processed independently.
    """
    daily_entry = F.struct((F.dayofmonth("local_date") - 1).alias("day"), "value")
    monthly_series = (
        daily_values(readings.filter(has_valid_coordinates()))
        .groupBy(*SITE, F.trunc("local_date", "month").alias("month"))
        .agg(F.collect_list(daily_entry).alias("series"))
    )
    points = checkpoint(monthly_series).withColumns(to_cartesian_km())
    in_home_cell = is_home_cell(2 * within_km).alias("at_home")
    cell_sites = explode_nearby_cells(points, within_km, 2 * within_km).select(
        *_AREA, *SITE, *AXES, "series.day", "series.value", in_home_cell
    )
    block_count = F.ceil(F.count("*") / block_sites).alias("blocks")
    dense_cells = cell_sites.groupBy(*_AREA).agg(block_count).filter("blocks > 1")
    block_pair_sites = (
        join_lookup(cell_sites, dense_cells, _AREA, "lat", "left")
        .fillna({"blocks": 1})
        .withColumn("own", F.pmod(F.hash(*SITE), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .selectExpr(
            "*",
            "stack(2, true, own, other, false, other, own) AS (asks, asking, giving)",
        )
        .filter("at_home OR NOT asks")
        .drop("at_home", "blocks", "own", "other")
    )
    partial_sums = block_pair_sites.groupBy(*_AREA, "asking", "giving").applyInArrow(
        _weighted_sums(within_km),
        "lat DOUBLE, lon DOUBLE, month DATE, day INT, own_pm25 DOUBLE,"
        " n BIGINT, weight DOUBLE, weighted DOUBLE",
    )
    estimates = (
        partial_sums.withColumn("local_date", F.date_add("month", "day"))
        .groupBy(*SITE_DAY, "own_pm25")
        .agg(
            F.sum("n").alias("n_neighbours"),
            F.try_divide(F.sum("weighted"), F.sum("weight")).alias("estimate_pm25"),
        )
    )
    return estimates.withColumn("ratio", F.try_divide("own_pm25", "estimate_pm25"))


def _weighted_sums(within_km: float) -> Callable[[pa.Table], pa.Table]:
    def flatten_series(sites: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten the series into arrays of site row index, zero-based day of month and value."""
        days, values = (sites[name].combine_chunks() for name in ("day", "value"))
        arrays = days.value_parent_indices(), days.flatten(), values.flatten()
        return tuple(array.to_numpy() for array in arrays)

    def compute_weighted_sums(block_pair: pa.Table) -> pa.Table:
        is_target = block_pair["asks"].to_numpy()
        targets = block_pair.filter(is_target)
        sources = block_pair.filter(~is_target)

        def pairwise_diff(name: str) -> np.ndarray:
            return targets[name].to_numpy()[:, None] - sources[name].to_numpy()

        chord = np.sqrt(sum(pairwise_diff(axis) ** 2 for axis in AXES))
        distance = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_KM), 1))
        )
        is_neighbour = (distance <= within_km) & (
            (pairwise_diff("lat") != 0) | (pairwise_diff("lon") != 0)
        )
        weights = is_neighbour / np.maximum(distance, MIN_DISTANCE_KM) ** 2

        has_value, values = np.zeros((2, len(sources), 31))
        site_idx, day_idx, value = flatten_series(sources)
        has_value[site_idx, day_idx], values[site_idx, day_idx] = 1, np.nan_to_num(
            value
        )
        site_idx, day_idx, value = flatten_series(targets)
        return pa.table(
            {
                **{name: targets[name].take(site_idx) for name in (*SITE, "month")},
                "day": day_idx,
                "own_pm25": value,
                "n": (is_neighbour @ has_value)[site_idx, day_idx].astype(np.int64),
                "weight": (weights @ has_value)[site_idx, day_idx],
                "weighted": (weights @ values)[site_idx, day_idx],
            }
        )

    return compute_weighted_sums
