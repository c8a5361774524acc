"""Batch jobs that run against a snapshot. Each writes to a sandbox and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import parse_day
from hazeline.lineage import checkpoint
from hazeline.operators.changes import is_in_days
from hazeline.operators.documents import scan_responses
from hazeline.operators.requests import plan_requests
from hazeline.operators.skew import bloom_filter_join
from hazeline.plans import load, refill, runs, upkeep
from hazeline.plans.clean import clean_days
from hazeline.plans.ingest import count_landed_readings, fetch_with_retries, ingest
from hazeline.schema import KEY, READING_COLUMNS
from hazeline.sources.database import SqlTable, embedded_database
from hazeline.sources.journal import Journal
from hazeline.sources.quarantine import Quarantine
from hazeline.sources.sandbox import Sandbox
from hazeline.sources.service import RecordedTransport
from hazeline.sources.snapshot import RECORDED_DAYS, REPORTING_YEAR, read_table
from hazeline.sources.withdrawals import is_from_runs

AUTUMN_CLOCK_CHANGE = date(2025, 10, 26)


def http_json_source(
    spark: SparkSession, snapshot: str, date_range: tuple[date, date] = RECORDED_DAYS
) -> DataFrame:
    """Fetch with retries and return raw readings from valid responses, without landing them."""
    sandbox = Sandbox(spark, snapshot)
    requests = plan_requests(sandbox.table("locations"), *date_range)
    transport = RecordedTransport(sandbox.table("api_responses"))
    responses, _ = fetch_with_retries(requests, transport, sandbox.scratch)
    return scan_responses(responses).drop("corrupt")


def ingest_raw(
    spark: SparkSession, snapshot: str, date_range: tuple[date, date] = RECORDED_DAYS
) -> DataFrame:
    """Ingest the recorded API responses for each site and day, and return one row per request."""
    sandbox = Sandbox(spark, snapshot, non_finite=False)
    transport = RecordedTransport(sandbox.table("api_responses"))
    return count_landed_readings(
        ingest(sandbox.table("locations"), *date_range, sandbox.raw, transport),
        sandbox.raw,
    )


def clean_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the raw JSON files, write them as Parquet and return the processed layer."""
    sandbox = Sandbox(spark, snapshot, "raw_documents")
    days = sandbox.days_of("raw_documents")
    clean_days(days, None, sandbox.raw, sandbox.processed)
    return sandbox.processed.read(days).drop("run_tag")


def load_warehouse(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all run files, including those with schema drift, and return the keyed table."""
    run_tables = "processed_readings", "drifted_readings"
    sandbox = Sandbox(spark, snapshot, *run_tables, "warehouse_readings")
    target = sandbox.catalogued_warehouse()
    load.load_days(sandbox.days_of(*run_tables), sandbox.processed, target)
    return target.read()


def load_sql_database(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the run files twice into an embedded database, and return its table."""
    sandbox = Sandbox(spark, snapshot, "processed_readings")
    days = sandbox.days_of("processed_readings")
    with embedded_database(spark) as url:
        target = SqlTable(spark, url)
        load.load_days(days, sandbox.processed, target)
        load.load_days(days, sandbox.processed, target)
        return checkpoint(target.read())


def api_to_warehouse(
    spark: SparkSession, snapshot: str, date_range: tuple[date, date] = RECORDED_DAYS
) -> DataFrame:
    """Run all three stages on the recorded API responses, and return the new keyed table."""
    sandbox = Sandbox(spark, snapshot, non_finite=False)
    target = sandbox.catalogued_warehouse()
    transport = RecordedTransport(sandbox.table("api_responses"))
    runs.run_all_stages(
        sandbox.table("locations"), *date_range, None, transport, sandbox, target
    )
    return target.read()


def daily_run(
    spark: SparkSession, snapshot: str, day: date = AUTUMN_CLOCK_CHANGE
) -> DataFrame:
    """Clean one day, overwrite it in the keyed table and return the table."""
    sandbox = Sandbox(spark, snapshot, "raw_documents", "warehouse_readings")
    runs.clean_and_load([day], None, sandbox.raw, sandbox.processed, sandbox.warehouse)
    return sandbox.warehouse.read()


def backfill_pending_days(
    spark: SparkSession, snapshot: str, date_range: tuple[date, date] = REPORTING_YEAR
) -> DataFrame:
    """Backfill days not marked as loaded in the run log, and report on every day in the range."""
    sandbox = Sandbox(spark, snapshot, "raw_documents", "warehouse_readings", "run_log")
    outcomes = runs.backfill(
        *date_range,
        None,
        sandbox.raw,
        sandbox.processed,
        sandbox.warehouse,
        sandbox.run_log
    )
    stored_day = parse_day(F.col("day_local"))
    return runs.describe_outcomes(
        outcomes, sandbox.processed, sandbox.warehouse.read(), stored_day
    )


def roll_back_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all runs, roll back each day's latest and return the table with a ``restored`` flag."""
    sandbox = Sandbox(spark, snapshot, "processed_readings", "warehouse_readings")
    journal = Journal(sandbox.warehouse)
    days = sandbox.days_of("processed_readings")
    load.load_valid_days(days, sandbox.processed, journal, sandbox.quarantine)
    latest_runs = (
        sandbox.table("processed_readings").groupBy("batch_day").agg(F.max("run_tag"))
    )
    rollback_runs = [tuple(run) for run in latest_runs.collect()]
    dates = journal.reach(days)
    unaffected = sandbox.warehouse.read_versions(dates, days).filter(
        ~is_from_runs(rollback_runs)
    )
    unaffected_keys = sandbox.scratch.keep(
        unaffected.select(*KEY, F.lit(False).alias("restored"))
    )
    journal.withdraw(rollback_runs)
    table = sandbox.warehouse.read()
    in_scope = F.col("ts_local").cast("date").isin(list(dates)) | is_in_days(days)
    # Force a sort-merge join: the keys are so small that Spark would broadcast millions of them.
    joined = table.filter(in_scope).join(
        unaffected_keys.hint("merge"), list(KEY), "left"
    )
    out_of_scope_rows = table.filter(~in_scope.eqNullSafe(True)).withColumn(
        "restored", F.lit(False)
    )
    return out_of_scope_rows.unionByName(joined.fillna({"restored": True}))


def replace_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite each batch day with its valid rows, rejecting no days; return the keyed table."""
    sandbox = Sandbox(spark, snapshot, "warehouse_readings")
    _load_valid_rows(sandbox, "processed_readings")
    return sandbox.warehouse.read()


def refill_missing_hours(
    spark: SparkSession, snapshot: str, date_range: tuple[date, date] = RECORDED_DAYS
) -> DataFrame:
    """Refetch the keyed table's incomplete site-days, and return the added readings."""
    sandbox = Sandbox(spark, snapshot, "warehouse_readings")
    transport = RecordedTransport(sandbox.table("api_responses"))
    return refill.refill_missing_hours(*date_range, transport, sandbox.warehouse)


def reload_fetch_windows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload every batch by its fetch window, and return the keyed table."""
    sandbox = Sandbox(spark, snapshot, "processed_readings", "warehouse_readings")
    days = sandbox.days_of("processed_readings")
    load.reload_windows(days, sandbox.processed, sandbox.warehouse, sandbox.quarantine)
    return sandbox.warehouse.read()


def upsert_corrections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the runs by key, and return the keyed table with each row's ``outcome``."""
    sandbox = Sandbox(spark, snapshot, "warehouse_readings")
    changes = load.merge_corrections(
        sandbox.table("processed_readings"), sandbox.warehouse, sandbox.quarantine
    )
    table = sandbox.warehouse.read().join(changes, list(KEY), "left")
    return table.select(*READING_COLUMNS, "outcome").fillna({"outcome": "unchanged"})


def load_with_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the valid rows from runs with schema drift, and return the quarantined rows."""
    return _load_valid_rows(Sandbox(spark, snapshot), "drifted_readings").read()


def load_change_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the keys that loading the runs would insert, update or delete."""
    incoming = read_table(spark, snapshot, "processed_readings")
    return load.preview_load(
        incoming, read_table(spark, snapshot, "warehouse_readings")
    )


def compact_processed_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact every day's run files, and return the processed layer."""
    sandbox = Sandbox(spark, snapshot, "processed_readings")
    days = sandbox.days_of("processed_readings")
    upkeep.compact_days(days, sandbox.processed)
    return sandbox.processed.read(days)


def reading_revision_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write and return each reading's revision history across runs."""
    sandbox = Sandbox(spark, snapshot)
    return upkeep.save_revision_history(
        sandbox.table("processed_readings"), sandbox.folder / "history"
    )


def reclean_warehouse(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the stored rows in place, and return the keyed table with a ``changed`` flag."""
    sandbox = Sandbox(spark, snapshot, "warehouse_readings")
    changes = upkeep.reclean_table(sandbox.warehouse).withColumn("changed", F.lit(True))
    table = bloom_filter_join(sandbox.warehouse.read(), changes, KEY)
    return table.select(*READING_COLUMNS, "changed").fillna({"changed": False})


def refresh_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise the keyed table, apply the runs as corrections and return the summary."""
    sandbox = Sandbox(spark, snapshot)
    summary = upkeep.DailySummary(spark, sandbox.folder / "summary")
    summary.build(sandbox.table("warehouse_readings"))
    summary.refresh(
        sandbox.table("warehouse_readings"), sandbox.table("processed_readings")
    )
    return summary.read()


def _load_valid_rows(sandbox: Sandbox, table_name: str) -> Quarantine:
    incoming = sandbox.table(table_name)
    quarantine = Quarantine(
        sandbox.spark, sandbox.folder / "quarantine", incoming.schema
    )
    load.load_valid_rows(incoming, sandbox.warehouse, quarantine)
    return quarantine
