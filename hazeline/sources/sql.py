"""Reference SQL (DuckDB dialect) for the expected results of the storage layer round trips."""

from hazeline.operators.sql import FLAT_READINGS_SQL

RAW_ROUND_TRIP_SQL = FLAT_READINGS_SQL

PROCESSED_ROUND_TRIP_SQL = "SELECT * FROM processed_readings"

CATALOG_ROUND_TRIP_SQL = "SELECT * FROM warehouse_readings"
