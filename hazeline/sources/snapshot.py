"""Readers for snapshots: directories with an export of every layer as ``<table>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from hazeline.schema import (
    DOCUMENT_SCHEMA,
    READING_SCHEMA,
    RUN_SCHEMA,
    TEXT_READING_SCHEMA,
    struct_of,
)
from hazeline.sources.exchanges import EXCHANGE_SCHEMA
from hazeline.sources.processed import PROCESSED_ROW_SCHEMA
from hazeline.sources.run_log import RUN_RECORD_SCHEMA

# Date ranges of a snapshot's reporting year and of its recorded HTTP exchanges.
REPORTING_YEAR = (date(2025, 9, 5), date(2026, 9, 4))
RECORDED_DAYS = (date(2025, 10, 23), date(2025, 10, 28))

TABLES = {
    "locations": (
        "location_id BIGINT, lat DOUBLE, lon DOUBLE,"
        " site_name STRING, town STRING, province STRING, time_zone STRING"
    ),
    "api_responses": EXCHANGE_SCHEMA,
    "raw_documents": struct_of(
        struct_of(batch_day=DateType(), landed_at=TimestampNTZType()), DOCUMENT_SCHEMA
    ),
    "processed_readings": PROCESSED_ROW_SCHEMA,
    "drifted_readings": struct_of(
        RUN_SCHEMA, TEXT_READING_SCHEMA, source_note=StringType()
    ),
    "warehouse_readings": READING_SCHEMA,
    "run_log": RUN_RECORD_SCHEMA,
    "pollutant_bands": "pollutant STRING, aqi_level INT, lower_ugm3 DOUBLE",
}


def read_table(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{snapshot}/{table}.parquet")


def read_stored_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the snapshot's warehouse table."""
    return read_table(spark, snapshot, "warehouse_readings")
