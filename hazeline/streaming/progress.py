"""Track which landed site days are pending cleaning, using the raw and processed layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.calendar import distinct_days
from hazeline.operators.constraints import all_not_null
from hazeline.schema import RUN_SCHEMA, SITE
from hazeline.sources.processed import ProcessedLayer
from hazeline.sources.raw import RawLayer
from hazeline.sources.table import ParquetTable
from hazeline.streaming.control import StreamSettings

_BATCH_COUNTS_SCHEMA = (
    "lat DOUBLE, lon DOUBLE, run_tag STRING, n_documents BIGINT, landed_at TIMESTAMP_NTZ,"
    " batch_day DATE, micro_batch BIGINT"
)
_PROGRESS_SCHEMA = (
    "batch_day DATE, lat DOUBLE, lon DOUBLE, n_documents BIGINT, last_landed_at TIMESTAMP_NTZ,"
    " n_runs BIGINT, last_run_tag STRING, progress STRING"
)


class StageProgress:
    """Merging counts is not idempotent, so each micro-batch writes its own partitions, which a
    replay overwrites. An output directory must therefore be used with only one checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tallies = ParquetTable(
            spark, f"{path}/tallies", _BATCH_COUNTS_SCHEMA, ["batch_day", "micro_batch"]
        )
        self._progress = ParquetTable(
            spark, f"{path}/progress", _PROGRESS_SCHEMA, ["batch_day"]
        )

    def follow(
        self, raw: RawLayer, processed: ProcessedLayer, settings: StreamSettings
    ) -> StreamingQuery:
        """Start or resume the stream. The layers are unioned, not joined, so neither blocks the other."""
        documents = raw.read_stream(settings.max_bytes_per_trigger)
        landings = documents.select("batch_day", "coord.lat", "coord.lon", "landed_at")
        run_files = processed.arrivals(settings.max_bytes_per_trigger)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            runs = processed.read_files(
                processed.arrived_files(batch_df.filter("path IS NOT NULL"))
            )
            events = batch_df.unionByName(
                runs.select(*RUN_SCHEMA.names, *SITE), allowMissingColumns=True
            )
            self._apply(events.filter(all_not_null(*SITE)), batch_id)

        return settings.start(
            landings.unionByName(run_files, allowMissingColumns=True), process_batch
        )

    def read(self) -> DataFrame:
        """Return one row per batch day and site present in either layer."""
        return self._progress.read()

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        batch_counts = events.groupBy("batch_day", *SITE, "run_tag").agg(
            F.count("landed_at").alias("n_documents"),
            F.max("landed_at").alias("landed_at"),
        )
        self._tallies.overwrite(
            batch_counts.withColumn("micro_batch", F.lit(batch_id).cast("long"))
        )

        days = distinct_days(events)
        stored_counts = self._tallies.read(
            self._tallies.partitions_with("batch_day", days)
        )
        totals = stored_counts.groupBy("batch_day", *SITE).agg(
            F.sum("n_documents").alias("n_documents"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_distinct("run_tag").alias("n_runs"),
            F.max("run_tag").alias("last_run_tag"),
        )
        progress = (
            F.when(F.col("n_runs") == 0, "waiting")
            .when(F.col("n_documents") == 0, "orphan")
            .otherwise("cleaned")
        )
        self._progress.overwrite(totals.withColumn("progress", progress))
