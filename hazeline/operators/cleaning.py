"""The cleaning rules: local time, believable values and index labels."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import format_day, format_time, local_clock
from hazeline.functions.values import (
    aqi_category,
    null_if_negative,
    valid_amount,
    valid_aqi,
)
from hazeline.operators.dedup import distinct_colocated
from hazeline.operators.documents import flatten_readings
from hazeline.operators.shares import Sampler
from hazeline.schema import KEY, LOCAL_ZONE, MEASURES, POLLUTANTS, READING_COLUMNS, SITE


def clean_values(readings: DataFrame) -> DataFrame:
    """Null an index that is off the scale and each negative pollutant; no row is dropped."""
    amounts = {name: null_if_negative(F.col(name)) for name in POLLUTANTS}
    return readings.withColumns({"aqi": valid_aqi(), **amounts})


def _derived_text_columns() -> dict[str, Column]:
    time = F.col("ts_local")
    return {
        "day_local": format_day(time),
        "ts_local_str": format_time(time),
        "aqi_category": aqi_category(),
    }


def add_text_columns(readings: DataFrame) -> DataFrame:
    """Add the three text columns that follow from ``ts_local`` and ``aqi``."""
    return readings.withColumns(_derived_text_columns())


def local_readings(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every list element with cleaned values and its ``ts_local`` in a zone."""
    readings = clean_values(flatten_readings(documents))
    return readings.withColumn("ts_local", local_clock(F.col("dt"), zone))


def clean_documents(
    documents: DataFrame, zone: str = LOCAL_ZONE, sample: Sampler | None = None
) -> DataFrame:
    """The distinct cleaned readings of each batch day.

    Repeats are dropped after cleaning, so readings that differ only in invalid values merge.
    The texts are derived afterwards, which keeps them out of the shuffle. Given a way to
    ``sample`` the documents, that shuffle also gathers each day's readings for writing.
    """

    def readings(some: DataFrame) -> DataFrame:
        return local_readings(some, zone).select("batch_day", *KEY, *MEASURES)

    if sample is None:
        distinct = readings(documents).distinct()
    else:
        distinct = distinct_colocated(
            readings(documents),
            ["batch_day"],
            SITE,
            lambda fraction: readings(sample(fraction)),
        )
    return add_text_columns(distinct).select("batch_day", *READING_COLUMNS)


def reclean(stored: DataFrame) -> DataFrame:
    """Apply the rules to stored rows, NaN and infinity included, and mark the ``changed`` ones."""
    rules = {**_derived_text_columns(), "aqi": valid_aqi()}
    amounts = {name: valid_amount(name) for name in POLLUTANTS}
    # NaN is the greatest of all numbers, so the two extremes tell whether any amount is invalid.
    invalid = (F.least(*POLLUTANTS) < 0) | (
        F.greatest(*POLLUTANTS) > sys.float_info.max
    )
    differences = [~rule.eqNullSafe(F.col(name)) for name, rule in rules.items()]
    changed = reduce(operator.or_, differences, invalid.eqNullSafe(True))
    return stored.withColumns({**rules, **amounts, "changed": changed})
