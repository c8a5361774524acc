"""Local time intervals that determine which stored rows a load can overwrite."""

from collections.abc import Collection, Iterable
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from hazeline.functions.clock import day_bounds, local_clock
from hazeline.lineage import create_local_dataframe
from hazeline.operators.calendar import days_between
from hazeline.schema import struct_of


class Span(NamedTuple):
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    def dates(self) -> list[date]:
        """Return the dates that the span overlaps."""
        return days_between(self.start.date(), (self.end - timedelta.resolution).date())


def date_spans(dates: Iterable[date]) -> list[Span]:
    """Return sorted spans that cover exactly the given dates."""
    day_starts = [datetime.combine(day, time()) for day in dates]
    return _merge_spans((start, start + timedelta(1)) for start in day_starts)


def fetch_spans(
    spark: SparkSession, days: Collection[date], window_zone: str, zone: str
) -> list[Span]:
    """Return sorted spans that cover the batch days' fetch windows, as local times in ``zone``."""
    start_ts, end_ts = day_bounds(F.col("day"), window_zone)
    batches = create_local_dataframe(spark, zip(days), struct_of(day=DateType()))
    return _merge_spans(
        batches.select(
            local_clock(start_ts, zone), local_clock(end_ts + 1, zone)
        ).collect()
    )


def in_spans(spans: list[Span]) -> Column:
    """Return whether ``ts_local`` falls within any of the spans, which must be sorted."""
    cases = [
        f"WHEN ts_local < TIMESTAMP_NTZ '{end}' THEN ts_local >= TIMESTAMP_NTZ '{start}'"
        for start, end in spans
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE false END") if cases else F.lit(False)


def _merge_spans(bounds: Iterable[tuple[datetime, datetime]]) -> list[Span]:
    spans: list[Span] = []
    for start, end in sorted(bounds):
        if spans and spans[-1].end == start:
            start = spans.pop().start
        spans.append(Span(start, end))
    return spans
