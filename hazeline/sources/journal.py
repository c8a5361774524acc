"""Journaled loads that can be rerun in any order and rolled back.

The warehouse table holds only the highest-precedence row per key. Its journal stores every run's
candidate rows (``offers``) and the pre-existing rows that runs displaced, so the table's dates can
be rebuilt from the journal alone. As a result, a rerun replaces everything its batch loaded on any
date, a row superseded by a withdrawn reading is restored, and an interrupted step can be retried.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from hazeline.lineage import checkpoint, create_local_dataframe
from hazeline.operators.calendar import distinct_days, reading_dates
from hazeline.operators.changes import is_in_days
from hazeline.operators.conform import conform_to_schema
from hazeline.operators.series import with_local_date
from hazeline.schema import KEY, READING_SCHEMA, RUN_SCHEMA, SITE, struct_of
from hazeline.sources.table import ParquetTable, day_partitions
from hazeline.sources.warehouse import (
    MISMATCHED_DATE_PARTITION,
    VERSIONED_READING_SCHEMA,
    Warehouse,
    partition_date,
    filter_by_dates,
)
from hazeline.sources.withdrawals import Run, is_from_runs

_WRITER = "journal"


class Journal:
    """A load target that replaces rows by source batch and keeps the latest row per key.

    A row loaded outside the journal is removed if a candidate has the same key or if it matches a
    loaded day. ``spare_neighbours`` exempts rows known to be from another batch from the latter.
    """

    def __init__(self, table: Warehouse, spare_neighbours: bool = False):
        self.table = table
        self.spare_neighbours = spare_neighbours
        spark = table.spark
        root = table.table.folder / "_journal"
        candidate_schema = struct_of(RUN_SCHEMA, READING_SCHEMA, local_date=DateType())
        displaced_schema = struct_of(VERSIONED_READING_SCHEMA, filed_under=DateType())
        self._runs = ParquetTable(spark, f"{root}/runs", RUN_SCHEMA, ["batch_day"])
        self._offers = ParquetTable(
            spark,
            f"{root}/offers",
            candidate_schema,
            ["batch_day", "local_date"],
            [*SITE, "ts_local"],
        )
        self._displaced = ParquetTable(
            spark, f"{root}/displaced", displaced_schema, ["filed_under"]
        )

    def ensure(self) -> None:
        """Create the table if it does not exist, and complete any interrupted withdrawals."""
        self.table.ensure()
        for request, runs in self.table.withdrawals.unfinished().items():
            self._settle({day for day, _ in runs})
            self.table.withdrawals.finish(request)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        affected_dates: Collection[date] | None = None,
    ) -> None:
        """Overwrite the batch days' candidate rows, recording an empty run for a day with none.

        Rows are journaled as read from the run files and deduplicated when merged into the table.
        """
        candidates = with_local_date(conform_to_schema(df))
        runs = candidates.select(*RUN_SCHEMA.names).distinct().collect()
        empty_runs = [
            (day, None) for day in set(days) - {run.batch_day for run in runs}
        ]
        replaced_partitions = self._offers.partitions_with("batch_day", days)
        self._offers.overwrite(candidates, replaced_partitions, gathered=True)
        self._runs.overwrite(
            create_local_dataframe(self.table.spark, runs + empty_runs, RUN_SCHEMA)
        )
        self._settle(days)

    def withdraw(self, runs: Collection[Run]) -> None:
        """Roll back the runs as if they had never been loaded, and exclude them from future loads.

        Raises ValueError for runs loaded outside the journal, which cannot be rolled back.
        """
        if new_runs := set(runs) - self.table.withdrawals.runs():
            days = {day for day, _ in new_runs}
            if (
                not self.table.read_versions(days)
                .filter(is_from_runs(new_runs) & ~_is_from_journal())
                .isEmpty()
            ):
                raise ValueError(
                    "only runs that were loaded through the journal can be withdrawn"
                )
            self.table.withdrawals.record(new_runs)
        self.ensure()

    def reach(self, days: Collection[date]) -> set[date]:
        """Return the batch days plus every date that they affect or previously affected."""
        partitions = self._offers.partitions_with("batch_day", days)
        return {*days, *(date.fromisoformat(day) for _, day in partitions)}

    def _settle(self, days: Collection[date]) -> None:
        """Recompute every date that the batch days affect or previously affected."""
        dates = self.reach(days)
        drop_withdrawn = self.table.withdrawals.skip
        candidates = drop_withdrawn(
            self._offers.read(self._offers.partitions_with("local_date", dates))
        )
        is_cleared = self._cleared(distinct_days(drop_withdrawn(self._runs.read())))

        unjournaled = self.table.read_versions(dates, days).filter(~_is_from_journal())
        displaced = unjournaled.filter(is_cleared)
        retained = unjournaled.filter(~is_cleared)
        if retained_dates := reading_dates(retained):
            overlapping = candidates.filter(
                F.col("local_date").isin(retained_dates)
            ).hint("merge")
            displaced = displaced.unionByName(
                retained.join(overlapping, list(KEY), "left_semi")
            )
        to_archive = displaced.withColumn("filed_under", partition_date())
        self._displaced.append_missing(checkpoint(to_archive))

        archived = self._displaced.read(
            day_partitions({*dates, MISMATCHED_DATE_PARTITION})
        )
        to_restore = filter_by_dates(archived, dates, days).filter(~is_cleared)
        journaled = candidates.withColumn("loaded_by", F.lit(_WRITER))
        is_affected_date = F.col("ts_local").cast("date").isin(list(dates))
        delete_condition = F.when(_is_from_journal(), is_affected_date).otherwise(
            is_cleared & (is_affected_date | is_in_days(days))
        )
        self.table.merge(
            journaled.unionByName(to_restore, allowMissingColumns=True),
            delete_condition,
            dates,
            [_is_from_journal(), F.isnull("_incoming"), *RUN_SCHEMA.names],
        )

    def _cleared(self, loaded_days: list[date]) -> Column:
        """Build a predicate for unjournaled rows that are removed by loading these days."""
        if not self.spare_neighbours:
            return is_in_days(loaded_days)
        return F.coalesce(F.col("batch_day").isin(loaded_days), is_in_days(loaded_days))


def _is_from_journal() -> Column:
    return F.col("loaded_by").eqNullSafe(_WRITER)
