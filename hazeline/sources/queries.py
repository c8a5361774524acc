"""Queries that round-trip snapshot tables through the storage layers, which must be lossless."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.documents import flatten_readings
from hazeline.schema import READING_COLUMNS
from hazeline.sources.sandbox import Sandbox


def raw_json_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write raw documents as JSON partitioned by day, then read them back as flattened readings."""
    sandbox = Sandbox(spark, snapshot, "raw_documents")
    return flatten_readings(sandbox.raw.read(sandbox.days_of("raw_documents")))


def parquet_zstd_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write processed rows as Parquet partitioned by day and run, then read them back."""
    sandbox = Sandbox(spark, snapshot, "processed_readings")
    return sandbox.processed.read(sandbox.days_of("processed_readings"))


def ensure_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Create and populate the warehouse table, then read it back through the catalog."""
    sandbox = Sandbox(spark, snapshot)
    target = sandbox.catalogued_warehouse()
    target.ensure()
    target.restore(sandbox.table("warehouse_readings"))
    return spark.table(target.name).select(*READING_COLUMNS)
