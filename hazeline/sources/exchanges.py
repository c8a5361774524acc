"""Log of every API request and response, used for auditing and replaying ingestion."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sources.table import ParquetTable, day_partitions

EXCHANGE_SCHEMA = (
    "response_id BIGINT, lat DOUBLE, lon DOUBLE, start_ts BIGINT, end_ts BIGINT,"
    " attempt INT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
)


class ExchangeLog:
    """An HTTP log with one row per attempt, including failures, partitioned by month.

    Request URLs are not stored, which keeps the API key out of the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{EXCHANGE_SCHEMA}, batch_day DATE, month DATE"
        self.table = ParquetTable(spark, path, schema, ["month"], ["batch_day"])

    def append(self, exchanges: DataFrame) -> None:
        """Append HTTP exchanges, which must include a ``batch_day`` column."""
        self.table.append(exchanges.withColumn("month", F.trunc("batch_day", "month")))

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the HTTP exchanges for the given batch days."""
        exchanges = self.table.read(day_partitions(day.replace(day=1) for day in days))
        return exchanges.filter(F.col("batch_day").isin(list(days))).drop(
            "batch_day", "month"
        )
