"""Builders for small test DataFrames. All values are synthetic."""

import calendar
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from hazeline.lineage import create_local_dataframe
from hazeline.sources.snapshot import TABLES

SITE = (50.45, 30.52)
SUMMER_DAY = date(2025, 9, 5)
WINTER_DAY = date(2026, 1, 15)


def window_start(day: date) -> int:
    """Return the start of a day's fetch window in Unix seconds."""
    return calendar.timegm(day.timetuple()) - 3 * 3600


def make_df(schema: StructType | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame. The schema may be a snapshot table name; missing values become null."""
    schema = TABLES.get(schema, schema) if isinstance(schema, str) else schema
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [
        [*map(row.get, schema.names)] if isinstance(row, dict) else row for row in rows
    ]
    return create_local_dataframe(SparkSession.active(), values, schema)


def make_list_element(
    dt: int | None, aqi: int | None = 2, **components: float | None
) -> dict:
    """Build one element of a raw document's `list` array."""
    return {"dt": dt, "main": {"aqi": aqi}, "components": components}


def document(
    day: date,
    hours: Iterable[float] = range(24),
    site: tuple = SITE,
    landed: int = 1,
    **values,
) -> dict:
    """Build a raw document with a reading at each given hour of the day's fetch window."""
    return {
        "batch_day": day,
        "landed_at": datetime(2026, 9, landed),
        "coord": {"lat": site[0], "lon": site[1]},
        "list": [
            make_list_element(window_start(day) + int(3600 * hour), **values)
            for hour in hours
        ],
    }


def reading(time: str | datetime, site: tuple = SITE, **values) -> dict:
    """Build a row of the keyed readings table."""
    ts = datetime.fromisoformat(str(time))
    string_fields = {"day_local": str(ts.date()), "ts_local_str": str(ts)}
    return {
        **string_fields,
        "ts_local": ts,
        "lat": site[0],
        "lon": site[1],
        "aqi": 2,
        **values,
    }


def make_run_row(
    time: str | datetime, run_tag: str = "a", day: date | None = None, **values
) -> dict:
    """Build a row of a processed run. The batch day defaults to the reading's date."""
    batch_day = day or datetime.fromisoformat(str(time)).date()
    return {**reading(time, **values), "batch_day": batch_day, "run_tag": run_tag}


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(directory: str | Path, pattern: str = "**") -> set[Path]:
    """Return the Parquet files under a directory. A rewritten file gets a new name."""
    return set(Path(directory).glob(f"{pattern}/*.parquet"))
