"""A partitioned Parquet table whose partitions can be replaced safely."""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hazeline.lineage import create_local_dataframe
from hazeline.operators.dedup import find_new_rows
from hazeline.schema import SITE
from hazeline.sources.files import (
    Folder,
    ManagedFolder,
    glob_any_of,
    run_concurrently,
    small_scans,
)

# Partition values as they appear in the path: ISO dates, integers or plain tags.
Partition = tuple[str, ...]

_STAGING = "_staging"

# Default number of site buckets for a new table.
SITE_BUCKETS = 16


class ParquetTable:
    """A single-writer table of ZSTD Parquet files in Hive-style ``column=value`` directories.

    Each method reads and writes only the partitions it needs. Old files are deleted by Spark's
    own overwrite, when the job that writes their replacements commits.

    Pass ``gathered=True`` to skip the shuffle when each partition's rows are already colocated
    in a few tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def partitions(
        self, candidates: Collection[Partition] | None = None
    ) -> set[Partition]:
        """Return the existing partitions, optionally restricted to ``candidates``."""
        return {self._partition_at(entry) for entry in self._find(candidates)}

    def partitions_with(
        self, column: str, values: Collection[object]
    ) -> set[Partition]:
        """Return the existing partitions whose value for ``column`` is in ``values``."""
        patterns = [
            glob_any_of(values) if name == column else "*" for name in self.partition_by
        ]
        entries = self.folder.find(self._entry(patterns)) if values else []
        return {self._partition_at(entry) for entry in entries}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        values = df.select(*self.partition_by).distinct().collect()
        return {tuple(map(str, row)) for row in values}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, treating missing paths as empty."""
        if partitions is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [self.folder / entry for entry in self._find(partitions)]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, df: DataFrame, gathered: bool = False) -> None:
        """Append rows to their partitions."""
        with _limit_task_size(df, gathered):
            self._writer(df, gathered).mode("append").parquet(self.folder.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append the distinct rows that are not stored yet, making replays idempotent."""
        affected = self.partitions_of(df)
        if affected:
            self.append(
                find_new_rows(df.select(*self.schema.names), self.read(affected))
            )

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions in ``df``, which must not have been read from this table.

        Any of ``partitions`` that receives no rows is left with one readable, empty file.
        """
        old_files = set(self._find(partitions, "/*.parquet"))
        writer = self._writer(df, gathered).mode("overwrite")
        with _limit_task_size(df, gathered):
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)
        new_files = set(self._find(partitions, "/*.parquet")) - old_files
        self._write_empty(
            set(partitions) - {self._partition_at(file) for file in new_files}
        )

    def rewrite(
        self, df: DataFrame, partitions: Collection[Partition], gathered: bool = False
    ) -> None:
        """Replace ``partitions`` with rows derived from their current contents.

        Spark swaps partitions one at a time, so a crash mid-commit could lose the only copy of
        some rows. The rows are therefore staged first, and ``recover`` completes an interrupted
        swap. Call ``recover`` before reading the data to rewrite.
        """
        existing = self.partitions(partitions)
        if not existing:
            self.overwrite(df, (), gathered)
            return
        stage = ManagedFolder(self.spark, self.folder / _STAGING, "swap")
        try:
            with _limit_task_size(df, gathered):
                df.select(*self.schema.names).write.parquet(
                    stage / "rows", compression="zstd"
                )
            stage.write("partitions.json", json.dumps(sorted(existing)).encode())
        except Exception:
            stage.remove()
            raise
        marker = ManagedFolder(self.spark, stage.path, "pending")
        marker.write("ready", b"")
        self._publish(stage, gathered)
        marker.remove()
        stage.remove()

    def recover(self) -> None:
        """Complete swaps interrupted in earlier runs, leaving their staged files in place."""
        for stage in self._unfinished_swaps():
            self._publish(stage)
            stage.write("recovered", b"")

    def partitions_in_swap(self) -> set[Partition]:
        """Return the partitions that may be incomplete due to a running or interrupted swap."""
        return set().union(*map(_staged_partitions, self._unfinished_swaps()))

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> set[Partition]:
        """Rewrite and return the partitions in ``df``, passing old and new rows to ``merge_fn``."""
        self.recover()
        affected = self.partitions_of(df)
        if affected:
            combined_df = self.read(affected).unionByName(df.select(*self.schema.names))
            self.rewrite(merge_fn(combined_df), affected)
        return affected

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by ``key``, which must determine the partition."""
        self.recover()
        affected = self.partitions_of(df)
        unchanged_df = self.read(affected).join(df, list(key), "left_anti")
        self.rewrite(unchanged_df.unionByName(df.select(*self.schema.names)), affected)

    def _unfinished_swaps(self) -> list[Folder]:
        markers = self.folder.find(f"{_STAGING}/*/pending-*/ready")
        stages = [
            Folder(self.spark, self.folder / marker.rsplit("/", 2)[0])
            for marker in markers
        ]
        return [stage for stage in stages if not stage.find("recovered")]

    def _publish(self, stage: Folder, gathered: bool = False) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(stage / "rows")
        self.overwrite(staged_df, _staged_partitions(stage), gathered)

    def _writer(self, df: DataFrame, gathered: bool) -> DataFrameWriter:
        """Build a sorted, partitioned writer; rebalance for even file sizes unless ``gathered``."""
        df = df.select(*self.schema.names)
        df = df if gathered else df.hint("rebalance", *self.partition_by)
        sorted_df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return sorted_df.write.partitionBy(*self.partition_by).option(
            "compression", "zstd"
        )

    def _write_empty(self, partitions: Collection[Partition]) -> None:
        if not partitions:
            return
        empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
            *self.partition_by
        )

        def write_partition(partition: Partition) -> None:
            path = self.folder / self._entry(partition)
            empty_df.write.parquet(path, mode="overwrite", compression="zstd")

        run_concurrently(self.spark, write_partition, partitions)

    def _find(
        self, partitions: Collection[Partition] | None, suffix: str = ""
    ) -> list[str]:
        if partitions is None:
            return self.folder.find(
                self._entry(["*"] * len(self.partition_by)) + suffix
            )
        if not partitions:
            return []
        requested = set(partitions)
        patterns = [glob_any_of(set(values)) for values in zip(*requested, strict=True)]
        entries = self.folder.find(self._entry(patterns) + suffix)
        return [entry for entry in entries if self._partition_at(entry) in requested]

    def _entry(self, values: Iterable[str]) -> str:
        return "/".join(
            f"{n}={v}" for n, v in zip(self.partition_by, values, strict=True)
        )

    def _partition_at(self, entry: str) -> Partition:
        segments = entry.split("/")[: len(self.partition_by)]
        return tuple(segment.partition("=")[2] for segment in segments)


class SiteBuckets:
    """Hash-partitions a table's sites, so a late-arriving document rewrites only its own bucket.

    The bucket count is persisted in the table's folder on first use and is fixed from then on.
    Choose it so that each bucket holds about one file of data per date.
    """

    def __init__(self, folder: Folder, count_if_new: int = SITE_BUCKETS):
        if count_if_new < 1:
            raise ValueError("a table needs at least one site bucket")
        self._folder = folder
        self._count_if_new = count_if_new

    @cached_property
    def count(self) -> int:
        """The table's number of buckets."""
        for marker in self._folder.find("_site_buckets-*"):
            return int(marker.rpartition("-")[2])
        self._folder.write(f"_site_buckets-{self._count_if_new}", b"")
        return self._count_if_new

    def column(self) -> Column:
        """Return the expression that computes each row's ``site_bucket``."""
        return (
            F.pmod(F.xxhash64(*SITE), F.lit(self.count))
            .cast("int")
            .alias("site_bucket")
        )


def _limit_task_size(df: DataFrame, gathered: bool) -> AbstractContextManager:
    """Limit the input split size if ``gathered``, since each task then sorts all it reads."""
    return small_scans(df.sparkSession) if gathered else nullcontext()


def _staged_partitions(stage: Folder) -> set[Partition]:
    return {tuple(values) for values in json.loads(stage.read("partitions.json"))}


def day_partitions(days: Iterable[object]) -> set[Partition]:
    """Return the partitions for ``days`` in a table partitioned by a single date column."""
    return {(str(day),) for day in days}


def save_by_month(df: DataFrame, path: str, time_column: str) -> DataFrame:
    """Write a derived table, overwriting the months in ``df``, and return the stored table."""
    output_df = df.withColumn(
        "month", F.trunc(F.col(time_column).cast("date"), "month")
    )
    table = ParquetTable(
        df.sparkSession, path, output_df.schema, ["month"], [time_column]
    )
    table.overwrite(output_df)
    return table.read().drop("month")
