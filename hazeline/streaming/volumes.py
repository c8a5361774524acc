"""Hourly ingestion volume per site, for detecting over-polling as it happens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.clock import hours_since_epoch, hour_start
from hazeline.operators.constraints import all_not_null
from hazeline.schema import SITE
from hazeline.sources.raw import RawLayer
from hazeline.sources.table import ParquetTable
from hazeline.streaming.control import StreamSettings

_VOLUME_SCHEMA = (
    "lat DOUBLE, lon DOUBLE, landing_hour TIMESTAMP_NTZ, n_documents BIGINT, n_readings BIGINT,"
    " oldest_batch_day DATE, landing_date DATE, micro_batch BIGINT"
)


class LandingVolumes:
    """Counts documents and readings by ``landed_at``, regardless of how late a file appears.

    Merging counts is not idempotent, so each micro-batch writes partial counts that are overwritten
    on replay and summed on read. An output directory must therefore be used with only one checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tallies = ParquetTable(
            spark, path, _VOLUME_SCHEMA, ["landing_date", "micro_batch"], SITE
        )

    def follow(self, raw: RawLayer, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the stream."""
        landings = raw.read_stream(settings.max_bytes_per_trigger).select(
            "coord.*",
            hour_start(hours_since_epoch(F.col("landed_at"))).alias("landing_hour"),
            F.lit(1).alias("n_documents"),
            F.coalesce(F.array_size("list"), F.lit(0)).alias("n_readings"),
            F.col("batch_day").alias("oldest_batch_day"),
        )
        return settings.start(landings.filter(all_not_null(*SITE)), self._apply)

    def read(self) -> DataFrame:
        """Return one row per site and UTC hour in which any of its documents landed."""
        return _aggregate_volumes(self._tallies.read())

    def _apply(self, landings: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "landing_date": F.col("landing_hour").cast("date"),
            "micro_batch": F.lit(batch_id).cast("long"),
        }
        self._tallies.overwrite(
            _aggregate_volumes(landings).withColumns(partition_cols)
        )


def _aggregate_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy(*SITE, "landing_hour").agg(
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_readings").alias("n_readings"),
        F.min("oldest_batch_day").alias("oldest_batch_day"),
    )
