"""Daily PM2.5 maps with uncertainty, by ordinary kriging of log concentrations.

Sites are first averaged per grid cell. This uses every site while bounding the number of
observations in a tile and its margin, regardless of network density. Each tile and date is then
solved as one small linear system.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    grid_cell_index,
    has_valid_coordinates,
    to_cartesian_km,
)
from hazeline.functions.values import is_valid_amount
from hazeline.lineage import checkpoint
from hazeline.models.moments import from_log_amount
from hazeline.operators.series import daily_values
from hazeline.operators.skew import spread
from hazeline.schema import SITE

CELLS_PER_DEGREE = 8
TILE_CELLS = 8
MARGIN_CELLS = 4

# Variogram lags, in cells, applied along rows, columns and diagonals.
LAGS = (1, 2, 3, 5, 8)
LAG_BIN_KM = 5.0

_DAY_CELL = ["local_date", "cell_y", "cell_x"]
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Variogram:
    """Exponential model with covariance ``sill * exp(-distance / range_km)`` and a per-site nugget.

    Fitting the three parameters needs at least three distance bins. With fewer, fallback values
    are used and ``assumed`` is true.
    """

    nugget: float
    sill: float
    range_km: float
    assumed: bool = False

    @classmethod
    def fit(cls, cells: DataFrame) -> "Variogram":
        """Fit the binned semivariances by weighted least squares, grid-searching the range."""
        bins = np.array(sorted(_semivariances(cells).collect()), float).reshape(-1, 4)
        distance, nugget_share, semivariance, pair_counts = bins.T
        if len(bins) < 3:
            variance = max(
                cells.agg(F.var_pop("level")).first()[0] or 0.0, _MIN_VARIANCE
            )
            return cls(variance / 2, variance / 2, 50.0, assumed=True)

        def fit_for_range(range_km: float) -> tuple[float, float, float, float]:
            basis = np.column_stack([nugget_share, -np.expm1(-distance / range_km)])
            weight = np.sqrt(pair_counts)
            params = np.linalg.lstsq(basis * weight[:, None], semivariance * weight)[0]
            params = np.maximum(params, _MIN_VARIANCE)
            return pair_counts @ (basis @ params - semivariance) ** 2, *params, range_km

        return cls(*map(float, min(map(fit_for_range, np.geomspace(5, 1000, 40)))[1:]))


def kriged_map(readings: DataFrame) -> DataFrame:
    """Predict the daily PM2.5 measurement at the centre of each grid cell near a site.

    ``pm25`` is the median estimate; ``pm25_low`` and ``pm25_high`` bound its 95% prediction
    interval. ``n_sites`` is the number of contributing sites. ``variogram_assumed`` is true if
    there were too few sites to fit the variogram.
    """
    cells = checkpoint(aggregate_cells(readings))
    return interpolate(cells, Variogram.fit(cells))


def aggregate_cells(readings: DataFrame) -> DataFrame:
    """Compute the site count, centroid, and mean and variance of log PM2.5 per date and cell."""
    cell_y, cell_x = (grid_cell_index(name, CELLS_PER_DEGREE) for name in SITE)
    return (
        daily_values(readings.where(has_valid_coordinates()))
        .where(is_valid_amount("value"))
        .withColumns(
            {
                "level": F.log1p("value"),
                "cell_y": cell_y,
                "cell_x": cell_x,
                **to_cartesian_km(),
            }
        )
        .groupBy(*_DAY_CELL)
        .agg(
            F.count("*").alias("n"),
            F.var_samp("level").alias("within"),
            *[F.avg(name).alias(name) for name in ("level", *AXES)],
        )
    )


def interpolate(cells: DataFrame, variogram: Variogram) -> DataFrame:
    """Krige every tile that has observations inside it or in its margin."""
    for axis in "yx":
        bounds = [
            F.floor((F.col(f"cell_{axis}") + s * MARGIN_CELLS) / TILE_CELLS)
            for s in (-1, 1)
        ]
        cells = cells.withColumn(f"tile_{axis}", F.explode(F.sequence(*bounds)))
    tiles = (
        cells.withColumn(
            "tile_x", _wrap_cell_index("tile_x", CELLS_PER_DEGREE * 360 // TILE_CELLS)
        )
        .groupBy("local_date", "tile_y", "tile_x")
        .agg(
            F.sum("n").alias("n_sites"),
            F.flatten(F.sort_array(F.collect_list(F.array(*AXES, "n", "level")))).alias(
                "seen"
            ),
        )
    )
    kriged_tiles = spread(tiles, "local_date", "tile_y", "tile_x").withColumn(
        "field", _krige_tile(variogram)
    )
    nodes = kriged_tiles.select("*", F.posexplode("field.level").alias("node", "level"))
    log_estimate = F.col("level")
    margin_of_error = 1.96 * F.col("field.deviation")[F.col("node")]
    cell_y = F.col("tile_y") * TILE_CELLS + F.floor(F.col("node") / TILE_CELLS)
    cell_x = F.col("tile_x") * TILE_CELLS + F.col("node") % TILE_CELLS
    return nodes.select(
        "local_date",
        ((cell_y + 0.5) / CELLS_PER_DEGREE).alias("lat"),
        ((cell_x + 0.5) / CELLS_PER_DEGREE).alias("lon"),
        "n_sites",
        from_log_amount(log_estimate).alias("pm25"),
        from_log_amount(log_estimate - margin_of_error).alias("pm25_low"),
        from_log_amount(log_estimate + margin_of_error).alias("pm25_high"),
        F.lit(variogram.assumed).alias("variogram_assumed"),
    ).where(has_valid_coordinates())


def _wrap_cell_index(name: str, period: int) -> Column:
    return F.pmod(F.col(name) + period // 2, F.lit(period)) - period // 2


def _semivariances(cells: DataFrame) -> DataFrame:
    """Compute mean distance, nugget fraction, semivariance and pair count per distance bin."""
    offsets = [
        (y * lag, x * lag) for lag in LAGS for y, x in ((0, 1), (1, 0), (1, 1), (1, -1))
    ]
    shifted_keys = ", ".join(f"cell_y + {y}, cell_x + {x}" for y, x in offsets)
    cell_structs = cells.select(*_DAY_CELL, F.struct("n", "level", *AXES).alias("b"))
    neighbours_expr = f"stack({len(offsets)}, {shifted_keys}) AS (cell_y, cell_x)"
    inter_cell = (
        cell_structs.selectExpr("local_date", "b AS a", neighbours_expr)
        .join(cell_structs, _DAY_CELL)
        .selectExpr(
            f"sqrt({' + '.join(f'pow(a.{axis} - b.{axis}, 2)' for axis in AXES)}) AS distance",
            "(1 / a.n + 1 / b.n) / 2 AS nugget_share",
            "pow(a.level - b.level, 2) / 2 AS semivariance",
            "1L AS pairs",
        )
    )
    intra_cell = cells.where("n > 1").selectExpr("0D", "1D", "within", "n - 1")
    means = [
        F.expr(f"sum({name} * pairs) / sum(pairs) AS {name}")
        for name in inter_cell.columns[:3]
    ]
    binned = inter_cell.union(intra_cell).groupBy(
        F.ceil(F.col("distance") / LAG_BIN_KM).alias("bin")
    )
    return binned.agg(*means, F.sum("pairs")).drop("bin")


def _krige_tile(variogram: Variogram) -> Column:
    """Compute the estimate and standard deviation for each cell of a tile, in row-major order."""
    nugget = variogram.nugget
    sill = variogram.sill
    range_km = variogram.range_km
    rows, columns = np.divmod(np.arange(TILE_CELLS**2), TILE_CELLS)

    def covariance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sill * np.exp(-np.linalg.norm(a[:, None] - b, axis=2) / range_km)

    def krige(
        tile_y: int, tile_x: int, flat_obs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lat = np.radians((tile_y * TILE_CELLS + rows + 0.5) / CELLS_PER_DEGREE)
        lon = np.radians((tile_x * TILE_CELLS + columns + 0.5) / CELLS_PER_DEGREE)
        nodes = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        observations = flat_obs.reshape(-1, len(AXES) + 2)
        coords = observations[:, :-2]
        counts = observations[:, -2]
        log_values = observations[:, -1]

        # The last row and column constrain the weights to sum to one.
        system = np.ones((len(coords) + 1, len(coords) + 1))
        system[:-1, :-1], system[-1, -1] = (
            covariance(coords, coords) + np.diag(nugget / counts),
            0,
        )
        rhs = np.vstack(
            [covariance(coords, EARTH_RADIUS_KM * nodes), np.ones(len(nodes))]
        )
        weights = np.linalg.solve(system, rhs)
        variance = sill + nugget - (weights * rhs).sum(axis=0)
        return log_values @ weights[:-1], np.sqrt(np.maximum(variance, 0))

    @F.pandas_udf("level ARRAY<DOUBLE>, deviation ARRAY<DOUBLE>")
    def krige_udf(
        tile_y: pd.Series, tile_x: pd.Series, flat_obs: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(krige, tile_y, tile_x, flat_obs), columns=["level", "deviation"]
        )

    return krige_udf("tile_y", "tile_x", "seen")
