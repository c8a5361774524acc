"""Interfaces that load targets must implement."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from hazeline.operators.spans import Span, fetch_spans
from hazeline.schema import FETCH_ZONE, LOCAL_ZONE


class DayTarget(Protocol):
    """A load target that accepts daily batches."""

    def ensure(self) -> None:
        """Create the schema and table if they do not exist."""

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        candidate_dates: Collection[date] | None = None,
    ) -> None:
        """Delete the given days and upsert the latest row in ``df`` for each key.

        ``candidate_dates`` holds the dates from ``explode_candidate_dates`` for ``df``, if already
        known. Implementations may ignore it.
        """


class KeyedTable(DayTarget, Protocol):
    """A keyed table, implemented by ``Warehouse`` for Parquet and ``SqlTable`` for a database."""

    def replace_spans(
        self,
        df: DataFrame,
        spans: list[Span],
        candidate_dates: Collection[date] | None = None,
    ) -> None:
        """Delete the given ``ts_local`` spans and upsert the latest row in ``df`` for each key."""

    def copy_dates(self, readings: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given dates with ``readings`` from another table's ``read_dates``."""

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Return the rows whose ``ts_local`` falls on one of the given dates."""


@dataclass(frozen=True)
class FetchWindowTarget:
    """A target in which a batch replaces its fetch window instead of its date.

    In winter a batch runs from 23:00 to 23:00, so replacing its date would also delete the last
    hour, which belongs to the next batch.
    """

    table: KeyedTable
    window_zone: str = FETCH_ZONE
    zone: str = LOCAL_ZONE

    def ensure(self) -> None:
        """Create the schema and table if they do not exist."""
        self.table.ensure()

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        candidate_dates: Collection[date] | None = None,
    ) -> None:
        """Delete the days' fetch windows and upsert the latest row in ``df`` for each key."""
        windows = fetch_spans(df.sparkSession, days, self.window_zone, self.zone)
        self.table.replace_spans(df, windows, candidate_dates)
