"""Batch date ranges, as Python lists and as DataFrame rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date in an inclusive range."""
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Return a ``batch_day`` column that explodes each row over an inclusive date range."""
    if end_date < start_date:
        raise ValueError(f"the day range {start_date} to {end_date} runs backwards")
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("batch_day")


def distinct_days(df: DataFrame, column: str = "batch_day") -> list[date]:
    """Return a column's sorted distinct dates. Their low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def reading_dates(readings: DataFrame) -> list[date]:
    """Return the sorted distinct dates of ``ts_local``."""
    return distinct_days(readings.select(F.col("ts_local").cast("date")), "ts_local")
