"""Orchestrate the pipeline stages. Each stage overwrites its output, so runs are safe to restart.

A pipeline run loads only the data it just cleaned, so earlier runs of a day cannot block or revert
it. Without a ``run_tag``, each day is tagged with its scheduled time and overwrites its own output.
"""

from collections.abc import Callable, Collection
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from hazeline.lineage import create_local_dataframe
from hazeline.operators.calendar import days_between
from hazeline.operators.conform import repair_times
from hazeline.plans.clean import clean_ready_days, run_tags
from hazeline.plans.ingest import ingest_days
from hazeline.plans.load import load_days
from hazeline.plans.outcomes import DayOutcome, Status, days_with
from hazeline.plans.targets import DayTarget
from hazeline.schema import FETCH_ZONE, KEY, LOCAL_ZONE, struct_of
from hazeline.sources.lake import Lake
from hazeline.sources.processed import ProcessedLayer
from hazeline.sources.raw import RawLayer
from hazeline.sources.run_log import RunLog
from hazeline.sources.service import Transport


def run_logged_stage(
    stage: str,
    job: Callable[[], list[DayOutcome]],
    run_log: RunLog | None,
    run_tag: str | None,
) -> list[DayOutcome]:
    """Run a stage, then log each day's outcome. Nothing is logged if the stage raises."""
    started_at, outcomes = _utc_now(), job()
    if run_log:
        states = {o.batch_day: "failed" if o.reasons else "success" for o in outcomes}
        run_log.record(stage, run_tags(states, run_tag), states, started_at, _utc_now())
    return outcomes


def clean_and_load(
    days: Collection[date],
    run_tag: str | None,
    raw: RawLayer,
    processed: ProcessedLayer,
    target: DayTarget,
    zone: str = LOCAL_ZONE,
    run_log: RunLog | None = None,
    checked: Collection[date] = (),
) -> list[DayOutcome]:
    """Run the scheduled job: clean days with readable raw input and overwrite them in the table."""
    clean_job = partial(clean_ready_days, days, run_tag, raw, processed, zone, checked)
    clean_outcomes = run_logged_stage("clean", clean_job, run_log, run_tag)
    tags = run_tags(days_with(clean_outcomes, Status.CLEANED), run_tag)
    load_job = partial(load_days, list(tags), processed, target, tags)
    load_outcomes = run_logged_stage("load", load_job, run_log, run_tag)
    return sorted(
        load_outcomes + [o for o in clean_outcomes if o.status is not Status.CLEANED]
    )


def run_all_stages(
    locations: DataFrame,
    first_day: date,
    last_day: date,
    run_tag: str | None,
    transport: Transport,
    lake: Lake,
    target: DayTarget,
    window_zone: str = FETCH_ZONE,
    zone: str = LOCAL_ZONE,
    retry_pause_seconds: float = 0.0,
    catch_up: bool = False,
) -> list[DayOutcome]:
    """Ingest, clean and load a date range, logging every API exchange and stage outcome.

    With ``catch_up``, days marked as loaded in the run log are skipped, and the remaining days
    are fetched only if they have not already landed.
    """
    days = set(days_between(first_day, last_day))
    loaded_days = days & lake.run_log.finished_days("load") if catch_up else set()
    already_landed = lake.raw.days(days - loaded_days) if catch_up else []
    days_to_fetch = days - loaded_days - set(already_landed)
    fetch_args = transport, window_zone, retry_pause_seconds, lake.exchanges
    ingest_job = partial(ingest_days, locations, days_to_fetch, lake.raw, *fetch_args)
    ingest_outcomes = run_logged_stage("ingest", ingest_job, lake.run_log, run_tag)

    landed = days_with(ingest_outcomes, Status.LANDED)
    layers = (lake.raw, lake.processed, target)
    outcomes = clean_and_load(
        already_landed + landed, run_tag, *layers, zone, lake.run_log, landed
    )
    outcomes += [o for o in ingest_outcomes if o.status is not Status.LANDED]
    return sorted(outcomes + [DayOutcome(day, Status.DONE) for day in loaded_days])


def backfill(
    first_day: date,
    last_day: date,
    run_tag: str | None,
    raw: RawLayer,
    processed: ProcessedLayer,
    target: DayTarget,
    run_log: RunLog,
    zone: str = LOCAL_ZONE,
) -> list[DayOutcome]:
    """Clean and load, in one batch, all days in the range not marked as loaded in the run log.

    Days are marked only after the load completes, so an interrupted run retries the same days.
    """
    days = set(days_between(first_day, last_day))
    loaded_days = days & run_log.finished_days("load")
    outcomes = clean_and_load(
        sorted(days - loaded_days), run_tag, raw, processed, target, zone, run_log
    )
    return sorted(outcomes + [DayOutcome(day, Status.DONE) for day in loaded_days])


def describe_outcomes(
    outcomes: list[DayOutcome],
    processed: ProcessedLayer,
    stored: DataFrame,
    stored_day: Column,
) -> DataFrame:
    """Return each day's status, scheduled run's distinct key count (if loaded) and stored count."""
    statuses = create_local_dataframe(
        processed.spark,
        [(outcome.batch_day, outcome.status.value) for outcome in outcomes],
        struct_of(batch_day=DateType(), status=StringType()),
    )
    tags = run_tags(days_with(outcomes, Status.LOADED))
    loaded = repair_times(processed.read_files(processed.files(list(tags), tags)))
    key_counts = loaded.groupBy("batch_day").agg(F.count_distinct(*KEY).alias("n_keys"))
    row_counts = stored.groupBy(stored_day.alias("batch_day")).agg(
        F.count("*").alias("n_stored")
    )
    return (
        statuses.join(key_counts, "batch_day", "left")
        .join(row_counts, "batch_day", "left")
        .fillna(0)
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
