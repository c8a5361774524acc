"""Audit queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.audits import layers, raw, responses, runs, volumes
from hazeline.lineage import Scratch
from hazeline.operators.constraints import count_violations
from hazeline.sources.snapshot import read_table


def fetch_reliability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each day's requests that succeeded on the first attempt, needed retries or failed."""
    return responses.fetch_reliability(read_table(spark, snapshot, "api_responses"))


def infer_raw_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the fields and types observed in each day's API responses."""
    return responses.field_census(read_table(spark, snapshot, "api_responses"))


def late_landings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count late-arriving documents to identify the days that need a rerun."""
    return raw.late_landings(read_table(spark, snapshot, "raw_documents"))


def cleaning_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the raw values that are missing, nulled by cleaning or kept."""
    return raw.cleaning_audit(read_table(spark, snapshot, "raw_documents"))


def key_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the keys for which deduplication drops readings."""
    return raw.key_conflicts(read_table(spark, snapshot, "raw_documents"))


def batch_day_spill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the local dates covered by each batch."""
    return raw.batch_day_spill(read_table(spark, snapshot, "raw_documents"))


def constraint_violations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the rows that violate each key, length and timestamp constraint, per batch."""
    return count_violations(read_table(spark, snapshot, "processed_readings"))


def cast_failure_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the values that tolerant casts silently convert to null in runs with schema drift."""
    return layers.cast_failures(read_table(spark, snapshot, "drifted_readings"))


def rerun_differences(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the keys each rerun added, dropped or revised, to catch bad reruns before loading."""
    return runs.rerun_differences(read_table(spark, snapshot, "processed_readings"))


def reconcile_layers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the keys missing from the next layer, per local date."""
    tables = ("raw_documents", "processed_readings", "warehouse_readings")
    return layers.reconcile_layers(
        *[read_table(spark, snapshot, table) for table in tables]
    )


def approx_distinct_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store HLL sketches per batch day and estimate distinct sites and keys from them."""
    sketches = volumes.DistinctCountSketches(
        spark, Scratch(spark, "distinct-counts").path
    )
    sketches.summarise(read_table(spark, snapshot, "raw_documents"))
    return sketches.by_period()


def approx_heavy_sites(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find heavy-hitter sites in each processed batch to detect over-polling before loading."""
    return volumes.heavy_sites(read_table(spark, snapshot, "processed_readings"))
