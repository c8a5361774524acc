"""Pollutant means and covariances, using partial aggregation before the shuffle."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.values import is_valid_amount
from hazeline.schema import KEY, POLLUTANTS


def complete_log_amounts(readings: DataFrame) -> DataFrame:
    """Keep readings whose pollutants are all valid and apply ``log1p`` to each concentration."""
    complete = readings.filter(reduce(operator.and_, map(is_valid_amount, POLLUTANTS)))
    return complete.selectExpr(
        *KEY, *[f"log1p({name}) AS {name}" for name in POLLUTANTS]
    )


def mean_and_covariance(columns: Sequence[str] = POLLUTANTS) -> list[Column]:
    """Build aggregates for ``n``, the ``mean`` vector and the row-major sample ``covariance``.

    Plain sums keep the aggregation buffer small and are accurate enough for log values. The
    columns must not contain nulls.
    """

    def covariance_expr(a: str, b: str) -> str:
        return (
            f"try_divide(sum({a} * {b}) - sum({a}) * sum({b}) / count(*), count(*) - 1)"
        )

    means = ", ".join(f"sum({name}) / count(*)" for name in columns)
    covariances = ", ".join(
        covariance_expr(*sorted((a, b))) for a in columns for b in columns
    )
    return [
        F.count("*").alias("n"),
        F.expr(f"array({means}) AS mean"),
        F.expr(f"array({covariances}) AS covariance"),
    ]


def literal_vector(values: Iterable[float]) -> Column:
    """Convert fitted parameters to an array literal of doubles."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def from_log_amount(estimate: Column) -> Column:
    """Invert ``log1p``, clamping the estimate so the concentration is finite and non-negative."""
    return F.expm1(F.least(F.greatest(estimate, F.lit(0.0)), F.lit(700.0)))
