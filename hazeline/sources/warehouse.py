"""The keyed table as partitioned Parquet: one row per local time and site."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, TimestampNTZType

from hazeline.functions.clock import parse_day
from hazeline.operators.changes import is_in_days
from hazeline.operators.conform import conform_to_schema
from hazeline.operators.dedup import first_per_key_colocated, precedence_order
from hazeline.operators.spans import Span, in_spans
from hazeline.schema import (
    NON_KEY_COLUMNS,
    READING_SCHEMA,
    READING_COLUMNS,
    RUN_SCHEMA,
    SITE,
    struct_of,
)
from hazeline.sources.table import SITE_BUCKETS, ParquetTable, Partition, SiteBuckets
from hazeline.sources.withdrawals import WithdrawalLog

# Each row records its source run or landing time, so late-arriving data can be ranked, and the
# stream or journal that wrote it, if any.
VERSIONED_READING_SCHEMA = struct_of(
    READING_SCHEMA, RUN_SCHEMA, landed_at=TimestampNTZType(), loaded_by=StringType()
)
_PARTITION_SCHEMA = struct_of(filed_under=DateType(), site_bucket=IntegerType())

# Sentinel partition date for rows whose ``day_local`` differs from the date of ``ts_local``.
MISMATCHED_DATE_PARTITION = date(9999, 12, 31)


class Warehouse:
    """The keyed table, optionally declared in the catalog as ``name`` (``schema.table``).

    It is partitioned by date and site bucket. Keys are found by the date of ``ts_local``, but
    days are replaced by the text in ``day_local``. The few rows in which the two disagree lie
    together under ``MISFILED``, so that neither lookup scans other days.

    A load that already knows the ``reach`` of its rows, their ``reached_dates``, saves a pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        site_buckets: int = SITE_BUCKETS,
    ):
        self.spark = spark
        self.name = name
        schema = struct_of(VERSIONED_READING_SCHEMA, _PARTITION_SCHEMA)
        self.table = ParquetTable(
            spark, path, schema, _PARTITION_SCHEMA.names, [*SITE, "ts_local"]
        )
        self.buckets = SiteBuckets(self.table.folder, site_buckets)
        self.withdrawals = WithdrawalLog(spark, self.table.folder / "_withdrawals")

    def ensure(self) -> None:
        """Create the schema and table if missing, and recover any interrupted load."""
        if self.table.folder.find("local_date=*"):
            raise ValueError(
                "this table has an older layout; restore its rows into a new one"
            )
        self.table.folder.create()
        self.table.recover()
        if self.name and not self.spark.catalog.tableExists(self._quoted_name()):
            self._create()

    def is_complete(self) -> bool:
        """Return whether the table exists and has no unfinished partition swap."""
        return self.table.folder.exists() and not self.table.partitions_in_swap()

    def read(self) -> DataFrame:
        """Return the fifteen reading columns of the whole table."""
        return self.table.read().select(*READING_COLUMNS)

    def read_partitioned(self) -> DataFrame:
        """Return all readings with the partition columns that ``filter_by_dates`` prunes on."""
        return self.table.read().select(*READING_COLUMNS, *_PARTITION_SCHEMA.names)

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows whose ``ts_local`` falls on one of ``dates``."""
        return self.read_versions(dates).select(*READING_COLUMNS)

    def read_versions(
        self, dates: Collection[date], days: Collection[date] = ()
    ) -> DataFrame:
        """Read versioned rows with ``ts_local`` on ``dates`` or ``day_local`` in ``days``."""
        partitions = self.table.partitions_with(
            "filed_under", {*dates, *days, MISMATCHED_DATE_PARTITION}
        )
        return filter_by_dates(self.table.read(partitions), dates, days).drop(
            *_PARTITION_SCHEMA.names
        )

    def restore(self, readings: DataFrame) -> None:
        """Populate an empty table from an export whose keys are already unique."""
        if self.table.partitions():
            raise ValueError(f"{self.table.folder.path} already holds readings")
        self.table.append(self._filed(_to_versioned_schema(readings)))
        self._declare(self.table.partitions())

    def copy_from(self, source: "Warehouse") -> None:
        """Populate an empty table from another, whose readings are already colocated by date."""
        if self.table.partitions():
            raise ValueError(f"{self.table.folder.path} already holds readings")
        self.table.append(
            self._filed(_to_versioned_schema(source.read())), gathered=True
        )
        self._declare(self.table.partitions())

    def copy_dates(self, readings: DataFrame, dates: Collection[date]) -> None:
        """Overwrite ``dates`` with the readings for those dates from another keyed table.

        The readings have unique keys and are colocated by date, so they need no shuffle. They
        also remain in the source, so an interrupted copy can simply be retried. Only rows with
        mismatched dates are staged, as they share files with rows from other dates.
        """
        self.table.recover()
        source_df = self._filed(_to_versioned_schema(readings))
        is_mismatched = F.col("filed_under") == MISMATCHED_DATE_PARTITION
        replaced = self.table.partitions_with(
            "filed_under", set(dates) - {MISMATCHED_DATE_PARTITION}
        )
        self.table.overwrite(source_df.filter(~is_mismatched), replaced, gathered=True)

        mismatched_df = self.table.read(
            self.table.partitions_with("filed_under", [MISMATCHED_DATE_PARTITION])
        )
        incoming_df = source_df.filter(is_mismatched)
        is_replaced = _reading_date().isin(list(dates))
        if affected := self.table.partitions_of(
            mismatched_df.filter(is_replaced).unionByName(incoming_df)
        ):
            self.table.rewrite(
                self.table.read(affected).filter(~is_replaced).unionByName(incoming_df),
                affected,
            )
        self._declare(
            self.table.partitions_with(
                "filed_under", {*dates, MISMATCHED_DATE_PARTITION}
            )
        )

    def amend(
        self, transform: Callable[[DataFrame], DataFrame], changed_df: DataFrame
    ) -> None:
        """Apply a transformation that preserves every key and therefore needs no shuffle.

        ``changed_df`` holds the changed rows with their new values and old partition columns.
        Only their source and destination partitions are rewritten.
        """
        self.table.recover()
        dates = F.explode(F.array("filed_under", partition_date())).alias("filed_under")
        if affected := self.table.partitions_of(
            changed_df.select(dates, "site_bucket")
        ):
            df = transform(self.table.read(affected)).withColumn(
                "filed_under", partition_date()
            )
            self.table.rewrite(df, affected, gathered=True)
        self._declare(affected)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, keeping the latest run's row among incoming duplicates."""
        self.merge(df)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        reach: Collection[date] | None = None,
    ) -> None:
        """Delete the stored rows whose ``day_local`` is in ``days``, then upsert."""
        days = self.withdrawals.days_left(df, days)
        self.merge(df, is_in_days(days), days, reach=reach)

    def replace_spans(
        self, df: DataFrame, spans: list[Span], reach: Collection[date] | None = None
    ) -> None:
        """Delete the stored rows whose ``ts_local`` falls in one of ``spans``, then upsert."""
        dates = {day for span in spans for day in span.dates()}
        self.merge(df, in_spans(spans), dates, reach=reach)

    def merge_versions(
        self,
        df: DataFrame,
        version_columns: Sequence[str],
        days: Collection[date] = (),
        writer: str = "stream",
    ) -> None:
        """Merge rows from ``writer``, keeping its latest row per key by ``version_columns``.

        Rows from other writers have lower precedence, and are deleted if their ``day_local`` is in
        ``days``. This writer's rows are retained, since they may come from an adjacent batch.
        """
        days = self.withdrawals.days_left(df, days)
        is_same_writer = F.col("loaded_by").eqNullSafe(writer)
        tagged_df = df.withColumn("loaded_by", F.lit(writer))
        delete_condition = ~is_same_writer & is_in_days(days)
        # Only a day's first batch rewrites its other buckets, to delete other writers' rows.
        other_writer_days = (
            self.read_versions((), days)
            .filter(delete_condition)
            .select("day_local")
            .distinct()
        )
        delete_dates = (
            [date.fromisoformat(row.day_local) for row in other_writer_days.collect()]
            if days
            else []
        )
        self.merge(
            tagged_df,
            delete_condition,
            delete_dates,
            [is_same_writer, *version_columns],
        )

    def merge(
        self,
        df: DataFrame,
        delete_condition: Column | None = None,
        delete_dates: Collection[date] = (),
        version_columns: Sequence[Column | str] = ("_incoming", *RUN_SCHEMA.names),
        reach: Collection[date] | None = None,
    ) -> None:
        """Merge incoming and stored rows, keeping the latest per key by ``version_columns``.

        Stored rows matching ``delete_condition`` are deleted; they must be partitioned under
        ``delete_dates`` or ``MISMATCHED_DATE_PARTITION``. Rows from withdrawn runs are skipped.
        """
        self.table.recover()
        delete_condition = (
            F.lit(False) if delete_condition is None else delete_condition
        )
        incoming_df = self.withdrawals.skip(_to_versioned_schema(df)).withColumn(
            "_incoming", F.lit(True)
        )
        affected = self._touched(incoming_df, delete_condition, delete_dates, reach)
        retained_df = (
            self.table.read(affected)
            .drop(*_PARTITION_SCHEMA.names)
            .filter(~delete_condition)
        )
        combined_df = retained_df.unionByName(incoming_df, allowMissingColumns=True)
        deduplicated_df = first_per_key_colocated(
            combined_df.select(
                "*", _reading_date().alias("_date"), self.buckets.column()
            ),
            ["_date", "site_bucket"],
            [*SITE, "ts_local"],
            precedence_order(version_columns, NON_KEY_COLUMNS),
            together=SITE,
        )
        self.table.rewrite(
            deduplicated_df.withColumn("filed_under", partition_date()),
            affected,
            gathered=True,
        )
        self._declare(affected)

    def _touched(
        self,
        df: DataFrame,
        delete_condition: Column,
        delete_dates: Collection[date],
        reach: Collection[date] | None,
    ) -> set[Partition]:
        """Return the partitions in which a merge may insert, update or delete rows."""
        if reach is None:
            partitions_df = df.select(
                explode_candidate_dates().alias("filed_under"), self.buckets.column()
            )
            affected = self.table.partitions_of(partitions_df)
        else:
            affected = {
                (str(day), str(n)) for day in reach for n in range(self.buckets.count)
            }
        affected |= self.table.partitions_with("filed_under", delete_dates)
        if (
            mismatched := self.table.partitions_with(
                "filed_under", [MISMATCHED_DATE_PARTITION]
            )
            - affected
        ):
            key_partition = F.concat_ws("/", _reading_date(), "site_bucket")
            may_change = delete_condition | key_partition.isin(
                ["/".join(partition) for partition in affected]
            )
            affected |= self.table.partitions_of(
                self.table.read(mismatched).filter(may_change)
            )
        return affected

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", partition_date().alias("filed_under"), self.buckets.column()
        )

    def _quoted_name(self, parts: slice = slice(None)) -> str:
        return ".".join(
            "`" + part.replace("`", "``") + "`" for part in self.name.split(".")[parts]
        )

    def _create(self) -> None:
        if schema := self._quoted_name(slice(-1)):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self.spark.sql(
            f"CREATE TABLE {self._quoted_name()} ({self.table.schema.toDDL()}) USING parquet"
            " PARTITIONED BY (filed_under, site_bucket) LOCATION {path}",
            path=self.table.folder.path,
        )
        self._declare(self.table.partitions())

    def _declare(self, partitions: Collection[Partition]) -> None:
        """Register ``partitions`` in the catalog, skipping any that do not exist."""
        if self.name is None:
            return
        name = self._quoted_name()
        if not self.spark.catalog.tableExists(name):
            self._create()
        elif existing := self.table.partitions(partitions):
            specs = [
                f"PARTITION (filed_under = '{day}', site_bucket = {n})"
                for day, n in existing
            ]
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
        self.spark.catalog.refreshTable(name)


def explode_candidate_dates() -> Column:
    """Explode each row into its key's lookup date and its target partition date."""
    return F.explode(F.array(_reading_date(), partition_date()))


def filter_by_dates(
    df: DataFrame, dates: Collection[date], days: Collection[date] = ()
) -> DataFrame:
    """Keep rows with ``ts_local`` on ``dates`` or ``day_local`` in ``days``, pruning partitions."""
    if "filed_under" in df.columns:
        df = df.filter(
            F.col("filed_under").isin(*dates, *days, MISMATCHED_DATE_PARTITION)
        )
    return df.filter(_reading_date().isin(list(dates)) | is_in_days(days))


def _reading_date() -> Column:
    return F.col("ts_local").cast("date")


def partition_date() -> Column:
    """Return the expression that computes each row's partition date."""
    reading_date = _reading_date()
    day_string = F.col("day_local")
    # Compare the strings first so that nearly all rows skip date parsing.
    is_mismatched = (day_string != reading_date.cast("string")) & parse_day(
        day_string
    ).isNotNull()
    return F.when(is_mismatched, MISMATCHED_DATE_PARTITION).otherwise(reading_date)


def _to_versioned_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, VERSIONED_READING_SCHEMA, keep=())
