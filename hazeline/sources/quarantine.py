"""Rows rejected during a load, partitioned by batch day and stored with a rejection reason."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from hazeline.schema import RUN_SCHEMA, TEXT_READING_SCHEMA, struct_of
from hazeline.sources.table import ParquetTable, day_partitions


class Quarantine:
    """A table with the ``row_schema`` columns, which must include ``batch_day``, plus ``reason``.

    By default values are stored as strings, so no source data is lost.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_schema: StructType | None = None
    ):
        schema = struct_of(
            row_schema or struct_of(RUN_SCHEMA, TEXT_READING_SCHEMA),
            reason=StringType(),
        )
        self.table = ParquetTable(spark, path, schema, ["batch_day"])

    def replace_days(self, rejected: DataFrame, days: Collection[date]) -> None:
        """Overwrite the days' partitions, clearing any that no longer have rejected rows."""
        self.table.overwrite(rejected, self.table.partitions(day_partitions(days)))

    def add(self, rejected: DataFrame) -> None:
        """Append rows idempotently, storing each distinct row only once."""
        self.table.append_missing(rejected)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read quarantined rows, optionally filtered to the given batch days."""
        return self.table.read(None if days is None else day_partitions(days))
