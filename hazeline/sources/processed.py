"""The processed layer: cleaned readings as ZSTD Parquet, partitioned by batch day and run."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping
from datetime import date
from enum import Enum
from fnmatch import fnmatchcase
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StructType

from hazeline.lineage import create_local_dataframe
from hazeline.operators.conform import union_conformed
from hazeline.schema import PROCESSED_READING_SCHEMA, RUN_SCHEMA, SITE, struct_of
from hazeline.sources.files import (
    BINARY_FILE_SCHEMA,
    Folder,
    glob_any_of,
    run_concurrently,
    file_stream,
)
from hazeline.sources.table import ParquetTable, day_partitions

PROCESSED_ROW_SCHEMA = struct_of(RUN_SCHEMA, PROCESSED_READING_SCHEMA)

_READINESS_SCHEMA = struct_of(
    batch_day=DateType(),
    **dict.fromkeys(["n_runs", "n_broken", "n_rows"], LongType()),
    ready=BooleanType(),
)

_TAG_PATTERN = re.compile(r"[0-9A-Za-z_.-]+")
_SPARK_FILE_NAME = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


class Layout(Enum):
    """Supported directory layouts for a day's files, as glob patterns."""

    RUN_FOLDER = "batch_day={days}/run_tag=*/[!_.]*.parquet"
    RUN_FILE = "{days}/data_*.parquet"
    COMPACTED = "batch_day={days}/part-*.parquet"


class RunFile(NamedTuple):
    """A data file and its run. Compacted files store the run tag in a column, not in the path.

    Files from the same write and directory are scanned together unless ``alone`` is set.
    """

    entry: str
    layout: Layout
    batch_day: date
    run_tag: str | None
    alone: bool = False

    @classmethod
    def at(cls, relative_path: str, layout: Layout) -> "RunFile":
        """Parse the batch day and run tag from a path relative to the layer's root."""
        day_segment, run_segment = relative_path.split("/")[:2]
        tags_by_layout = {
            Layout.RUN_FOLDER: unquote(run_segment.removeprefix("run_tag="), "latin-1"),
            Layout.RUN_FILE: run_segment.removeprefix("data_").removesuffix(".parquet"),
        }
        tag = tags_by_layout.get(layout)
        tag = "" if tag == "__HIVE_DEFAULT_PARTITION__" else tag
        return cls(relative_path, layout, date.fromisoformat(day_segment[-10:]), tag)

    @classmethod
    def of_path(cls, path: str) -> "RunFile | None":
        """Parse a full path into a file to scan individually; return None if no layout matches."""
        for layout in Layout:
            pattern = layout.value.format(days="????-??-??")
            relative_path = "/".join(path.split("/")[-pattern.count("/") - 1 :])
            if fnmatchcase(relative_path, pattern):
                return cls.at(relative_path, layout)._replace(alone=True)
        return None

    @property
    def run(self) -> tuple[date, str | None]:
        """The batch day and run tag."""
        return self.batch_day, self.run_tag

    @property
    def write_id(self) -> str:
        """An ID shared by all files from one Spark write, which have the same schema."""
        match = _SPARK_FILE_NAME.search(self.entry)
        return match[1] if match else self.entry

    @property
    def siblings(self) -> str:
        """A glob for the same write's files in this directory, so a scan need not list each."""
        glob = _SPARK_FILE_NAME.sub(r"/part-*-\1*.parquet", self.entry)
        return self.entry if self.alone else glob


class ProcessedLayer:
    """Reads and writes run outputs, which may differ in columns, column order and types."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._whole_days = self._table(PROCESSED_ROW_SCHEMA, ["batch_day"])

    def write_run(
        self,
        readings: DataFrame,
        run_tag: str | Mapping[date, str],
        days: Collection[date],
        gathered: bool = False,
    ) -> None:
        """Overwrite the days' output for ``run_tag``, either a single tag or one per day.

        A day without readings gets an empty file. Set ``gathered`` to skip the shuffle when the
        readings are already partitioned by day.
        """
        tags = {
            str(day): run_tag if isinstance(run_tag, str) else run_tag[day]
            for day in days
        }
        for tag in tags.values():
            if not _TAG_PATTERN.fullmatch(tag):
                raise ValueError(
                    f"a run tag holds only letters, digits and _.- but got {tag!r}"
                )
        self._whole_days.recover()
        tag_map = F.str_to_map(F.lit(",".join(map(":".join, tags.items()))))
        tagged = readings.withColumn(
            "run_tag", tag_map[F.col("batch_day").cast("string")]
        )
        self._table(PROCESSED_ROW_SCHEMA, RUN_SCHEMA.names).overwrite(
            tagged, tags.items(), gathered
        )

    def append_runs(self, df: DataFrame) -> None:
        """Append rows with any schema that includes ``batch_day`` and ``run_tag``."""
        self._whole_days.recover()
        self._table(df.schema, RUN_SCHEMA.names).append(df)

    def rewrite_days(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the days' rows and compact them into a few evenly sized files."""
        if days and self.folder.find(
            Layout.RUN_FILE.value.format(days=glob_any_of(days))
        ):
            raise ValueError(
                "days with single run files of another writer cannot be rewritten"
            )
        self._whole_days.recover()
        self._whole_days.rewrite(transform(self.read(days)), day_partitions(days))

    def files(
        self, days: Collection[date], tags: Mapping[date, str] | None = None
    ) -> list[RunFile]:
        """List the days' files, optionally filtered to the runs in ``tags``.

        A run directory supersedes a single run file with the same tag.
        """
        all_files = [
            RunFile.at(relative_path, layout)
            for layout in (Layout if days else ())
            for relative_path in self.folder.find(
                layout.value.format(days=glob_any_of(days))
            )
        ]
        partitioned_runs = {
            file.run for file in all_files if file.layout is not Layout.RUN_FILE
        }
        return [
            file
            for file in all_files
            if file.layout is not Layout.RUN_FILE or file.run not in partitioned_runs
            if tags is None or file.run_tag == tags[file.batch_day]
        ]

    def read(
        self,
        days: Collection[date],
        target_schema: StructType = PROCESSED_READING_SCHEMA,
    ) -> DataFrame:
        """Read all runs for the days, matching columns by name and casting to ``target_schema``."""
        return self.read_files(self.files(days), target_schema)

    def read_files(
        self,
        files: list[RunFile],
        target_schema: StructType = PROCESSED_READING_SCHEMA,
        delivered: bool = False,
    ) -> DataFrame:
        """Read files conformed to ``target_schema``; ``delivered`` also keeps the original values.

        Reads one Parquet footer per write and uses one scan per distinct schema.
        """
        sample_paths = {file.write_id: file.entry for file in files}
        schemas = {
            write_id: self.folder.parquet_schema(path)
            for write_id, path in sample_paths.items()
        }
        groups = _group_files(
            files, lambda file: (file.layout, schemas[file.write_id])
        ).values()

        def scan_group(group: list[RunFile]) -> DataFrame:
            schema = self.spark.read.parquet(self.folder / group[0].entry).schema
            df = self._scan(self.spark.read.format("parquet"), schema, group)
            return (
                _drop_superseded_rows(df, files)
                if group[0].layout is Layout.COMPACTED
                else df
            )

        scans = run_concurrently(self.spark, scan_group, groups) or [
            create_local_dataframe(self.spark, [], RUN_SCHEMA)
        ]
        return union_conformed(scans, target_schema, delivered)

    def arrivals(self, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """Stream the ``path`` of each new file. Files are not opened, so any schema is accepted."""
        reader = file_stream(self.spark, max_bytes_per_trigger).format("binaryFile")
        reader = reader.schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
        return reader.load(self.folder / "{batch_day=,}????-??-??").select("path")

    def arrived_files(self, batch_df: DataFrame) -> list[RunFile]:
        """Return the files in one micro-batch of ``arrivals`` without listing storage again."""
        paths = batch_df.select("path").collect()
        return [file for (path,) in paths if (file := RunFile.of_path(path))]

    def readiness(
        self, days: Collection[date], files: list[RunFile] | None = None
    ) -> DataFrame:
        """Return run, corrupt run and row counts and a ``ready`` flag for each expected day.

        ``files`` restricts the check to a subset of the days' files. A day that is being compacted
        is reported as having no runs.
        """
        compacting = self._whole_days.partitions_in_swap()
        files = self.files(days) if files is None else files
        files = [file for file in files if (str(file.batch_day),) not in compacting]
        n_rows, n_nonempty_files = self._count_rows(files)
        totals = {day: Counter() for day in days}
        for run, run_files in _group_files(files, lambda file: file.run).items():
            # Only the footer distinguishes an empty file from a corrupt one that the count skipped.
            is_corrupt = n_nonempty_files[run] < len(run_files) and any(
                self.folder.parquet_schema(file.entry) is None for file in run_files
            )
            totals[run[0]].update(
                runs=1, broken=int(is_corrupt), rows=0 if is_corrupt else n_rows[run]
            )
        rows = [
            (
                day,
                counts["runs"],
                counts["broken"],
                counts["rows"],
                counts["runs"] > 0 and not counts["broken"],
            )
            for day, counts in totals.items()
        ]
        return create_local_dataframe(self.spark, rows, _READINESS_SCHEMA)

    def _count_rows(self, files: list[RunFile]) -> tuple[Counter, Counter]:
        """Count rows and non-empty files per run without reading any data columns."""
        reader = self.spark.read.format("parquet").option("ignoreCorruptFiles", True)
        scans = [
            self._scan(reader, struct_of(_unread=IntegerType()), group).select(
                *RUN_SCHEMA.names, "_metadata.file_name"
            )
            for group in _group_files(files, lambda file: file.layout).values()
        ]
        n_rows, n_files = Counter(), Counter()
        if scans:
            by_run = reduce(DataFrame.union, scans).groupBy(*RUN_SCHEMA.names)
            totals = by_run.agg(F.count("*"), F.count_distinct("file_name"))
            for day, tag, *counts in totals.collect():
                n_rows[day, tag], n_files[day, tag] = counts
        return n_rows, n_files

    def _scan(
        self, reader: DataFrameReader, schema: StructType, files: list[RunFile]
    ) -> DataFrame:
        """Scan files of one layout, adding the batch day and run tag from their paths."""
        paths = sorted({self.folder / file.siblings for file in files})
        layout = files[0].layout
        if layout is Layout.RUN_FILE:
            day, tag = (
                F.regexp_extract(
                    "_metadata.file_path", r"/([^/]+)/data_([^/]*)\.parquet$", group
                )
                for group in (1, 2)
            )
            df = reader.schema(schema).load(paths)
            return df.withColumns({"batch_day": day.cast("date"), "run_tag": tag})
        reader = reader.option("basePath", self.folder.path)
        if layout is Layout.RUN_FOLDER:
            df = reader.schema(struct_of(schema, RUN_SCHEMA)).load(paths)
            return df.withColumn("run_tag", F.coalesce("run_tag", F.lit("")))
        df = reader.schema(struct_of(schema, batch_day=DateType())).load(paths)
        tag = (
            F.col("run_tag")
            if "run_tag" in schema.names
            else F.lit(None).cast("string")
        )
        return df.withColumn("run_tag", tag)

    def _table(self, schema: StructType, partition_by: list[str]) -> ParquetTable:
        sort_columns = [name for name in (*SITE, "ts_local") if name in schema.names]
        return ParquetTable(
            self.spark, self.folder.path, schema, partition_by, sort_columns
        )


def _group_files(files: Iterable[RunFile], key: Callable[[RunFile], Hashable]) -> dict:
    groups = defaultdict(list)
    for file in files:
        groups[key(file)].append(file)
    return groups


def _drop_superseded_rows(compacted: DataFrame, files: list[RunFile]) -> DataFrame:
    """Drop compacted rows whose run was rewritten after compaction."""
    days = {file.batch_day for file in files if file.layout is Layout.COMPACTED}
    rerun_keys = {
        f"{file.batch_day}/{file.run_tag}"
        for file in files
        if file.layout is not Layout.COMPACTED and file.batch_day in days
    }
    return (
        compacted.filter(~F.concat_ws("/", *RUN_SCHEMA.names).isin(*rerun_keys))
        if rerun_keys
        else compacted
    )
