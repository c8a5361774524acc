"""Source apportionment by non-negative matrix factorisation.

Each site's mean concentrations by month and hour of day are factorised into non-negative source
strengths and non-negative pollutant profiles for a few sources (Paatero and Tapper, 1994).
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.values import null_outside
from hazeline.lineage import checkpoint
from hazeline.models.moments import literal_vector
from hazeline.schema import POLLUTANTS, SITE

# Tracer pollutants for each source, used only to initialise and label its profile.
TRACERS = {
    "traffic": ("no_ugm3", "no2_ugm3", "co_ugm3"),
    "heating": ("pm25_ugm3", "pm10_ugm3", "co_ugm3"),
    "industry": ("so2_ugm3",),
    "agriculture": ("nh3_ugm3",),
    "photochemical": ("o3_ugm3",),
}

# The density of air. Higher concentrations are physically impossible.
AIR_UGM3 = 1.2e9

MAX_PASSES = 30

# Stop when an iteration reduces the error by at most this fraction of the total sum of squares.
TOLERANCE = 2e-4

_SWEEPS = 30


def apportion_sources(
    readings: DataFrame, tracers: Mapping[str, tuple[str, ...]] = TRACERS
) -> DataFrame:
    """Estimate each source's mean contribution and share of the total, per site and pollutant.

    ``observed_ugm3`` is the observed mean that the summed contributions approximate. It is null
    for pollutants the site does not measure, in which case the contributions are inferred.
    ``converged`` is false if the profiles were still improving at the iteration limit.
    """
    month = F.trunc(F.col("ts_local").cast("date"), "month")
    hourly_means = checkpoint(
        readings.groupBy(*SITE, month, F.hour("ts_local"))
        .agg(*[F.avg(null_outside(F.col(p), 0, AIR_UGM3)).alias(p) for p in POLLUTANTS])
        .select(*SITE, *POLLUTANTS)
        .dropna("all", subset=list(POLLUTANTS))
    )
    # Scale each pollutant by its mean so that all have roughly equal weight in the fit.
    scales = np.array(
        [mean or 1.0 for mean in hourly_means.select(*map(F.avg, POLLUTANTS)).first()]
    )
    scaled = hourly_means.withColumns(
        {p: F.col(p) / s for p, s in zip(POLLUTANTS, scales, strict=True)}
    )
    initial = np.array(
        [[0.05 + (p in markers) for p in POLLUTANTS] for markers in tracers.values()]
    )
    profiles, converged = fit_profiles(_normalize_by_row_max(scaled), initial)

    sources = range(len(tracers))
    site_means = (
        scaled.withColumn("strengths", _estimate_source_strengths(profiles))
        .groupBy(*SITE)
        .agg(
            F.array(*[F.avg(F.col("strengths")[i]) for i in sources]).alias(
                "strengths"
            ),
            F.array(*map(F.avg, POLLUTANTS)).alias("observed"),
        )
    )
    p, s = F.col("p"), F.col("s")
    scale = literal_vector(scales)[p]
    contributions = [
        F.col("strengths")[i] * literal_vector(profiles[i])[p] * scale for i in sources
    ]
    return (
        site_means.select(
            *SITE, "strengths", F.posexplode("observed").alias("p", "observed")
        )
        .select(
            "*",
            sum(contributions).alias("total"),
            F.posexplode(F.array(*contributions)).alias("s", "part"),
        )
        .select(
            *SITE,
            F.lit(list(POLLUTANTS))[p].alias("pollutant"),
            F.lit(list(tracers))[s].alias("source"),
            F.col("part").alias("contribution_ugm3"),
            F.try_divide("part", "total").alias("share"),
            (F.col("observed") * scale).alias("observed_ugm3"),
            F.lit(converged).alias("converged"),
        )
    )


def _normalize_by_row_max(df: DataFrame) -> DataFrame:
    """Divide each row by its maximum so that an outlier cannot dominate a source profile."""
    row_max = F.greatest(*POLLUTANTS)
    return df.select(*[F.try_divide(name, row_max).alias(name) for name in POLLUTANTS])


def fit_profiles(
    df: DataFrame, profiles: np.ndarray, max_iterations: int = MAX_PASSES
) -> tuple[np.ndarray, bool]:
    """Return profiles fitted by alternating least squares, ignoring nulls, and a convergence flag.

    In each iteration, tasks solve for their rows' source strengths and aggregate the small normal
    equations used to update the profiles. The strengths are never stored or shuffled.
    """
    solve, (n_sources, n_pollutants) = _nonnegative_solver(), profiles.shape
    previous_error = np.inf
    for _ in range(max_iterations):
        partial_sums = df.mapInPandas(
            _normal_equations(profiles), "slot INT, value DOUBLE"
        )
        totals = sorted(partial_sums.groupBy("slot").sum("value").collect())
        if not totals:
            return profiles, True
        error, sum_of_squares, *sums = (value for _, value in totals)
        equations = np.reshape(sums, (n_pollutants, n_sources, n_sources + 1))
        profiles = solve(equations[..., :-1], equations[..., -1], profiles.T).T
        if previous_error - error <= TOLERANCE * sum_of_squares:
            return profiles, True
        previous_error = error
    return profiles, False


def _nonnegative_solver() -> Callable:
    """Build a batched non-negative least-squares solver (coordinate descent on normal equations)."""

    def solve(gram: np.ndarray, rhs: np.ndarray, initial: np.ndarray) -> np.ndarray:
        solution = initial.copy()
        for _ in range(_SWEEPS):
            for i in range(solution.shape[1]):
                residual = rhs[:, i] - np.einsum("nk,nk->n", gram[:, i], solution)
                solution[:, i] = np.maximum(
                    solution[:, i] + residual / (gram[:, i, i] + 1e-12), 0
                )
        return solution

    return solve


def _strength_solver(profiles: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    solve = _nonnegative_solver()
    # A small ridge penalty keeps a source near zero at sites that measure none of its pollutants.
    ridge = 1e-3 * np.diag((profiles**2).sum(axis=1))

    def solve_strengths(concentrations: np.ndarray) -> np.ndarray:
        products = np.einsum("ip,jp->pij", profiles, profiles)
        gram = np.tensordot(~np.isnan(concentrations), products, 1) + ridge
        rhs = np.nan_to_num(concentrations) @ profiles.T
        return solve(gram, rhs, np.zeros_like(rhs))

    return solve_strengths


def _estimate_source_strengths(profiles: np.ndarray) -> Column:
    solve_strengths = _strength_solver(profiles)

    @F.pandas_udf("array<double>")
    def strengths_udf(concentrations: pd.DataFrame) -> pd.Series:
        return pd.Series(list(solve_strengths(concentrations.to_numpy(float))))

    return strengths_udf(F.struct(*POLLUTANTS))


def _normal_equations(profiles: np.ndarray) -> Callable[[Iterator], Iterator]:
    """Build a ``mapInPandas`` function that computes partial sums for the profile update.

    Each batch yields its squared error, its sum of squares and each pollutant's normal equations.
    """
    solve_strengths = _strength_solver(profiles)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            observed = batch.to_numpy(float)
            strengths = solve_strengths(observed)
            equations = [
                strengths[not_null].T
                @ np.column_stack([strengths[not_null], column[not_null]])
                for column, not_null in zip(
                    observed.T, ~np.isnan(observed.T), strict=True
                )
            ]
            errors = [
                np.nansum((observed - strengths @ profiles) ** 2),
                np.nansum(observed**2),
            ]
            values = np.concatenate([errors, np.ravel(equations)])
            yield pd.DataFrame({"slot": np.arange(len(values)), "value": values})

    return compute_partial_sums
