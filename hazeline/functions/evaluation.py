"""Helpers that prevent repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown does not duplicate it."""
    return F.explode(F.array(value))
