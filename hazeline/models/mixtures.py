"""Multivariate pollutant analysis: correlations, principal components and anomaly detection."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from hazeline.functions.evaluation import with_pushdown_barrier
from hazeline.functions.values import valid_amount
from hazeline.lineage import checkpoint, create_local_dataframe
from hazeline.models.moments import complete_log_amounts, mean_and_covariance
from hazeline.operators.skew import join_lookup
from hazeline.schema import KEY, POLLUTANTS, SITE, struct_of

# Squared distance cutoff: the 99.9th percentile of chi-square with eight degrees of freedom.
ANOMALY_THRESHOLD = 26.12
RIDGE = 1e-6

_NUM_POLLUTANTS = len(POLLUTANTS)
_LOADING_SCHEMA = struct_of(
    component_no=IntegerType(),
    pollutant=StringType(),
    loading=DoubleType(),
    variance_share=DoubleType(),
    n_readings=LongType(),
)


def pollutant_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per site and pollutant pair, over rows where both are valid.

    Pairs whose squared concentrations could overflow or underflow a double are recomputed with
    each column scaled by its maximum.
    """
    pairs = list(combinations(POLLUTANTS, 2))
    stack_args = ", ".join(f"{i}, {a}, {b}" for i, (a, b) in enumerate(pairs))
    paired = (
        readings.select(*SITE, *[valid_amount(name).alias(name) for name in POLLUTANTS])
        .selectExpr(*SITE, f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .selectExpr(
            *SITE, "pair", "IF(b IS NULL, NULL, a) AS a", "IF(a IS NULL, NULL, b) AS b"
        )
    )
    correlations = checkpoint(_pearson(paired))
    keys = [*SITE, "pair"]
    needs_scaling = F.expr(
        "defined AND (greatest(top_a, top_b) > 1e100 OR least(top_a, top_b) < 1e-100)"
    )
    if not correlations.where(needs_scaling).isEmpty():
        scales = correlations.where(needs_scaling).select(*keys, "top_a", "top_b")
        scaled = join_lookup(paired, scales, keys, "a").selectExpr(
            *keys, "a / top_a a", "b / top_b b"
        )
        correlations = correlations.where(~needs_scaling).unionByName(_pearson(scaled))
    name_a, name_b = (
        F.lit(list(names))[F.col("pair")] for names in zip(*pairs, strict=True)
    )
    return correlations.select(
        *SITE,
        name_a.alias("pollutant_a"),
        name_b.alias("pollutant_b"),
        "n_pairs",
        F.expr("IF(abs(r) > 1, sign(r), r) AS correlation"),
    )


def _pearson(paired: DataFrame) -> DataFrame:
    is_defined = F.expr("count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b)")
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return paired.groupBy(*SITE, "pair").agg(
        F.count("a").alias("n_pairs"),
        F.when(is_defined, pearson).alias("r"),
        is_defined.alias("defined"),
        *[F.max(name).alias(f"top_{name}") for name in "ab"],
    )


def principal_components(readings: DataFrame, count: int = 3) -> DataFrame:
    """Compute the leading eigenvectors of the log-concentration correlation matrix in one pass."""
    varies_expr = " AND ".join(f"min({name}) < max({name})" for name in POLLUTANTS)
    moments = (
        complete_log_amounts(readings)
        .agg(*mean_and_covariance(), F.expr(varies_expr))
        .first()
    )
    n, _, covariance, all_vary = moments
    rows = []
    if n > _NUM_POLLUTANTS and all_vary:
        matrix = np.reshape(covariance, (_NUM_POLLUTANTS, _NUM_POLLUTANTS))
        stddevs = np.sqrt(np.diag(matrix))
        eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(stddevs, stddevs))
        for rank in range(1, count + 1):
            vector = eigenvectors[:, -rank]
            loadings = vector * np.sign(vector[np.argmax(np.abs(vector).round(12))])
            share = eigenvalues[-rank] / _NUM_POLLUTANTS
            rows += [
                (rank, *entry, share, n)
                for entry in zip(POLLUTANTS, loadings, strict=True)
            ]
    return create_local_dataframe(readings.sparkSession, rows, _LOADING_SCHEMA)


def unusual_mixtures(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Return each site's multivariate outliers, scored by squared Mahalanobis distance."""
    log_readings = complete_log_amounts(readings)
    moments = (
        log_readings.groupBy(*SITE)
        .agg(*mean_and_covariance())
        .where(F.col("n") >= min_readings)
    )
    site_params = moments.select(
        *SITE,
        F.col("n").alias("n_fitted"),
        "mean",
        _whitening_matrix("covariance").alias("whitening"),
    )
    joined = join_lookup(log_readings, site_params, SITE, "ts_local")
    centred = joined.withColumns(
        {p: F.col(p) - F.col("mean")[i] for i, p in enumerate(POLLUTANTS)}
    )
    whitened_exprs = [
        " + ".join(
            f"whitening[{n * (n - 1) // 2 + i}] * {POLLUTANTS[i]}" for i in range(n)
        )
        for n in range(1, _NUM_POLLUTANTS + 1)
    ]
    score = F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
    scored = centred.select(
        *KEY, "n_fitted", with_pushdown_barrier(score).alias("score")
    )
    return scored.where(F.col("score") > ANOMALY_THRESHOLD)


def _whitening_matrix(covariance_col: str) -> Column:
    """Compute the whitening matrix (inverse Cholesky factor) as a flattened lower triangle."""

    @F.pandas_udf("array<double>")
    def whitening_udf(matrices: pd.Series) -> pd.Series:
        stacked = np.stack(matrices).reshape(
            -1, _NUM_POLLUTANTS, _NUM_POLLUTANTS
        ) + RIDGE * np.eye(_NUM_POLLUTANTS)
        inverse = np.linalg.inv(np.linalg.cholesky(stacked))
        return pd.Series(list(inverse[:, *np.tril_indices(_NUM_POLLUTANTS)]))

    return whitening_udf(covariance_col)
