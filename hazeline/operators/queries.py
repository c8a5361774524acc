"""Run individual pipeline steps against a snapshot to inspect their output without writing it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import (
    cleaning,
    conform,
    dedup,
    documents,
    ranking,
    requests,
    zones,
)
from hazeline.schema import KEY
from hazeline.sources.snapshot import REPORTING_YEAR, read_table


def request_plan(
    spark: SparkSession, snapshot: str, span: tuple[date, date] = REPORTING_YEAR
) -> DataFrame:
    """Plan each site's history requests, with both fixed-offset and local-day bounds."""
    requests_df = requests.plan_requests(
        read_table(spark, snapshot, "locations"), *span
    )
    return requests.with_request_metadata(requests_df)


def scan_raw_json(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the recorded response bodies into flat, raw readings, flagging corrupt bodies."""
    return documents.scan_responses(read_table(spark, snapshot, "api_responses"))


def explode_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Explode the raw documents into one flat, uncleaned reading per element."""
    return documents.flatten_readings(read_table(spark, snapshot, "raw_documents"))


def to_local_time(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each reading with its local time, cleaned values, label and source document columns."""
    readings = cleaning.local_readings(read_table(spark, snapshot, "raw_documents"))
    return cleaning.add_text_columns(readings)


def distinct_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct cleaned readings that the clean stage would write."""
    return cleaning.clean_documents(read_table(spark, snapshot, "raw_documents"))


def clean_in_site_zones(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one cleaned reading per site and Unix timestamp, in the site's time zone."""
    locations = read_table(spark, snapshot, "locations")
    return zones.clean_in_site_zones(
        read_table(spark, snapshot, "raw_documents"), locations
    )


def tolerant_cast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Conform runs with schema drift to the keyed table's schema."""
    return conform.conform_to_schema(read_table(spark, snapshot, "drifted_readings"))


def repair_timestamp(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the processed rows with each null time column filled from the others."""
    return conform.prepare_for_load(read_table(spark, snapshot, "processed_readings"))


def rank_within_key(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the processed rows within each batch day and key, adding the rank as ``place``."""
    df = repair_timestamp(spark, snapshot)
    return ranking.rank_within_key(
        df, ["batch_day", *KEY], dedup.latest_first_order(), "pm25_ugm3"
    )


def keep_first_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the row that would be loaded for each batch day and key."""
    return dedup.get_latest_per_key(
        repair_timestamp(spark, snapshot), ["batch_day", *KEY]
    )
