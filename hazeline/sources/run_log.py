"""A log of stage runs, used by backfills to determine which days are still pending."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from hazeline.lineage import create_local_dataframe
from hazeline.schema import struct_of
from hazeline.sources.files import Folder

RUN_RECORD_SCHEMA = struct_of(
    run_id=LongType(),
    stage=StringType(),
    batch_day=DateType(),
    run_tag=StringType(),
    attempt=IntegerType(),
    run_state=StringType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
)


class RunLog:
    """An append-only Parquet log with a few rows per day; ``run_id`` increases over time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all recorded attempts."""
        self.folder.create()
        return self.spark.read.schema(RUN_RECORD_SCHEMA).parquet(self.folder.path)

    def append(self, records: DataFrame) -> None:
        """Append records, such as those exported from a scheduler."""
        records.select(*RUN_RECORD_SCHEMA.names).write.parquet(
            self.folder.path, mode="append"
        )

    def finished_days(self, stage: str) -> set[date]:
        """Return the days whose latest run of the stage succeeded."""
        latest = (
            self.read()
            .filter(F.col("stage") == stage)
            .groupBy("batch_day")
            .agg(F.max_by("run_state", "run_id").alias("run_state"))
        )
        return {
            row.batch_day for row in latest.filter("run_state = 'success'").collect()
        }

    def record(
        self,
        stage: str,
        run_tags: Mapping[date, str],
        states: Mapping[date, str],
        started_at: datetime,
        ended_at: datetime,
    ) -> None:
        """Record all of a run's days in a single file, so the write is atomic."""
        if not states:
            return
        n_attempts = F.count_if(F.col("stage") == stage)
        history = (
            self.read()
            .coalesce(1)
            .groupBy("batch_day")
            .agg(F.max("run_id"), n_attempts)
        )
        day_stats = history.collect() if history.inputFiles() else []
        last_id = max((run_id for _, run_id, _ in day_stats), default=0)
        prior_attempts = {day: count for day, _, count in day_stats}
        rows = [
            (
                run_id,
                stage,
                day,
                run_tags[day],
                prior_attempts.get(day, 0) + 1,
                state,
                started_at,
                ended_at,
            )
            for run_id, (day, state) in enumerate(sorted(states.items()), last_id + 1)
        ]
        self.append(
            create_local_dataframe(self.spark, rows, RUN_RECORD_SCHEMA).coalesce(1)
        )
