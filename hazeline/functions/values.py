"""Measurement validation and AQI category labels."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.schema import AQI_LABELS


def null_outside(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Replace values outside the inclusive range with null."""
    return F.when(value.between(lower_bound, upper_bound), value)


def null_if_negative(value: Column) -> Column:
    """Replace negative values, the API's sentinels for missing measurements, with null."""
    return F.when(value >= 0, value)


def map_codes_to_labels(code: Column, labels: Mapping[int | str, str]) -> Column:
    """Map codes to labels, returning null for unknown codes."""
    return F.coalesce(*[F.when(code == key, label) for key, label in labels.items()])


def valid_aqi(name: str = "aqi") -> Column:
    """Return the named AQI column with out-of-range values set to null."""
    return null_outside(F.col(name), min(AQI_LABELS), max(AQI_LABELS))


def aqi_category(name: str = "aqi") -> Column:
    """Return the category label for the named AQI column, or null for unknown levels."""
    return map_codes_to_labels(F.col(name), AQI_LABELS)


def is_valid_amount(name: str) -> Column:
    """Check whether a pollutant value is finite and non-negative. Supports predicate pushdown."""
    return F.col(name).between(0.0, sys.float_info.max)


def valid_amount(name: str) -> Column:
    """Return the named pollutant column with negative, infinite and NaN values set to null."""
    return F.when(is_valid_amount(name), F.col(name))
