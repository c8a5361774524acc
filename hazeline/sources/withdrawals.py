"""Track the runs withdrawn from a keyed table, so that later loads cannot reinsert them."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.calendar import distinct_days
from hazeline.sources.files import Folder, ManagedFolder

# A run is identified by its batch day and tag.
Run = tuple[date, str]


def is_from_runs(runs: Collection[Run]) -> Column:
    """Return a predicate that matches rows from any of ``runs``."""
    run_ids = [f"{day}/{tag}" for day, tag in runs]
    return F.concat_ws("/", "batch_day", "run_tag").isin(run_ids)


class WithdrawalLog:
    """Stores one folder per withdrawal request, with ``recorded`` and ``finished`` markers."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def record(self, runs: Collection[Run]) -> None:
        """Record a withdrawal request. It takes effect only once fully written."""
        request = ManagedFolder(self.folder.spark, self.folder.path, "request")
        request.write("runs.json", json.dumps(sorted(runs), default=str).encode())
        request.write("recorded", b"")

    def runs(self) -> set[Run]:
        """Return all withdrawn runs."""
        return set().union(*map(self._runs_of, self._requests("recorded")))

    def unfinished(self) -> dict[str, set[Run]]:
        """Return the pending requests, whose runs may still have rows in the table."""
        pending = self._requests("recorded") - self._requests("finished")
        return {request: self._runs_of(request) for request in pending}

    def finish(self, request: str) -> None:
        """Mark a request as finished."""
        self.folder.write(f"{request}/finished", b"")

    def skip(self, df: DataFrame) -> DataFrame:
        """Filter out rows from withdrawn runs."""
        withdrawn = self.runs()
        return df.filter(~is_from_runs(withdrawn)) if withdrawn else df

    def days_left(self, df: DataFrame, days: Collection[date]) -> list[date]:
        """Return the days to replace, excluding those with only withdrawn runs in ``df``."""
        excluded_days = {day for day, _ in self.runs()} & set(days)
        if excluded_days:
            excluded_days &= set(distinct_days(df)) - set(distinct_days(self.skip(df)))
        return sorted(set(days) - excluded_days)

    def _requests(self, marker: str) -> set[str]:
        return {entry.partition("/")[0] for entry in self.folder.find(f"*/{marker}")}

    def _runs_of(self, request: str) -> set[Run]:
        entries = json.loads(self.folder.read(f"{request}/runs.json"))
        return {(date.fromisoformat(day), tag) for day, tag in entries}
