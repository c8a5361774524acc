"""Lagged cross-correlation of PM2.5 between nearby grid cells.

Readings are aggregated to one hourly series per cell. Each tile of cells is processed together with
its halo, so a series is shuffled a few times instead of once per neighbour and lag, and task
memory is bounded by the tile size and the date range.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import grid_cell_index, has_valid_coordinates
from hazeline.operators.series import hourly_values
from hazeline.schema import SITE

CELLS_PER_DEGREE = 4
SEARCH_RADIUS_CELLS = 4
MAX_LAG_HOURS = 12
MIN_HOURS = 72

# Absolute tolerance for treating levels or correlations as equal.
TOLERANCE = 1e-9

_TILE_CELLS = 8
_CELL_KEY = ["cell_y", "cell_x"]
_LAG_COLUMN_TYPES = {
    **dict.fromkeys([*_CELL_KEY, "other_y", "other_x", "lag_hours"], "INT"),
    "n_hours": "BIGINT",
    "correlation": "DOUBLE",
}


def travel_lags(readings: DataFrame) -> DataFrame:
    """Find the lag with the highest correlation for each pair of cells within the search radius.

    A cell's hourly level is ``ln(1 + m)``, where ``m`` is the mean across its sites. The other cell
    in a pair has the greater ``(y, x)``, and a positive lag means that it trails the first. A lag
    requires enough overlapping hours with neither series constant. Ties go to the lowest lag.
    """
    cell_cols = [
        grid_cell_index(name, CELLS_PER_DEGREE).alias(c)
        for name, c in zip(SITE, _CELL_KEY, strict=True)
    ]
    series = (
        hourly_values(readings.where(has_valid_coordinates()))
        .groupBy(*cell_cols, "hour")
        .agg(F.log1p(F.avg("value")).alias("level"))
        .groupBy(*_CELL_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("hour", "level"))).alias("series"))
        .where(F.size("series") >= MIN_HOURS)
        .select(*_CELL_KEY, "series.hour", "series.level")
    )
    # Replicate each cell to the tiles of in-range cells with a lower (y, x); none is further north.
    for axis, offsets in (
        ("y", (-SEARCH_RADIUS_CELLS, 0)),
        ("x", (-SEARCH_RADIUS_CELLS, SEARCH_RADIUS_CELLS)),
    ):
        tile_bounds = [
            F.floor((F.col(f"cell_{axis}") + offset) / _TILE_CELLS)
            for offset in offsets
        ]
        series = series.withColumn(f"tile_{axis}", F.explode(F.sequence(*tile_bounds)))

    def find_best_lag(cell, other) -> tuple[int, int, float] | None:
        start_hour = min(cell.hour[0], other.hour[0]) - MAX_LAG_HOURS
        other_levels = np.full(
            max(cell.hour[-1], other.hour[-1]) + MAX_LAG_HOURS + 1 - start_hour, np.nan
        )
        other_levels[other.hour - start_hour] = other.level
        candidates = []
        for lag in range(-MAX_LAG_HOURS, MAX_LAG_HOURS + 1):
            shifted = other_levels[cell.hour + (lag - start_hour)]
            a = cell.level[~np.isnan(shifted)]
            b = shifted[~np.isnan(shifted)]
            if len(a) >= MIN_HOURS and min(np.ptp(a), np.ptp(b)) > TOLERANCE:
                a, b = a - a.mean(), b - b.mean()
                candidates.append(
                    (lag, len(a), min(max(a @ b / np.sqrt(a @ a * (b @ b)), -1.0), 1.0))
                )
        max_correlation = max(
            (correlation for _, _, correlation in candidates), default=0
        )
        return next(
            (
                candidate
                for candidate in candidates
                if candidate[2] >= max_correlation - TOLERANCE
            ),
            None,
        )

    def compute_tile_lags(tile_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        cells_by_key = {(cell.cell_y, cell.cell_x): cell for cell in pdf.itertuples()}
        rows = [
            (y, x, *other_key, *best_lag)
            for (y, x), cell in cells_by_key.items()
            if (y // _TILE_CELLS, x // _TILE_CELLS) == tile_key
            for other_key, other in cells_by_key.items()
            if other_key > (y, x)
            and max(other_key[0] - y, abs(other_key[1] - x)) <= SEARCH_RADIUS_CELLS
            if (best_lag := find_best_lag(cell, other))
        ]
        return pd.DataFrame(rows, columns=list(_LAG_COLUMN_TYPES))

    schema = ", ".join(map(" ".join, _LAG_COLUMN_TYPES.items()))
    return series.groupBy("tile_y", "tile_x").applyInPandas(compute_tile_lags, schema)
