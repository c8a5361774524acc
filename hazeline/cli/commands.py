"""CLI command handlers. Commands that process individual days return one outcome per day."""

import inspect
from functools import partial

from pyspark.sql import functions as F

from hazeline.audits.volumes import DistinctCountSketches
from hazeline.cli.analyses import ANALYSES, RESULT_TIME_COLUMNS
from hazeline.cli.context import Context, UsageError
from hazeline.plans import runs, upkeep
from hazeline.plans.clean import clean_ready_days, run_tags
from hazeline.plans.ingest import ingest_days
from hazeline.plans.load import load_days, merge_days, reload_windows
from hazeline.plans.mirror import sync_dates
from hazeline.plans.outcomes import DayOutcome, Status, split_ready
from hazeline.plans.refill import refill_missing_hours
from hazeline.plans.salvage import salvage_rows
from hazeline.streaming import stages
from hazeline.streaming.alerts import PoorAirAlerts
from hazeline.streaming.board import ConditionsBoard
from hazeline.streaming.control import StreamSettings
from hazeline.streaming.daily_means import DailyMeans
from hazeline.streaming.progress import StageProgress
from hazeline.streaming.volumes import LandingVolumes

REPLACE_MODES = ("days", "windows", "batches")
LOAD_MODES = (*REPLACE_MODES, "keys")
STREAMS = (
    "days",
    "clean",
    "load",
    "merge",
    "means",
    "board",
    "alerts",
    "progress",
    "volumes",
)


def ingest(context: Context) -> list[DayOutcome]:
    """Fetch the requested days for every site and write the responses to the raw layer."""
    lake, options = context.lake, context.options
    fetch_args = (
        context.transport(),
        options.window_zone,
        options.retry_pause,
        lake.exchanges,
    )
    job = partial(
        ingest_days, context.locations(), context.days(), lake.raw, *fetch_args
    )
    return runs.run_logged_stage("ingest", job, lake.run_log, None)


def clean(context: Context) -> list[DayOutcome]:
    """Clean the requested days' raw documents and write them as a run in the processed layer."""
    lake = context.lake
    tag = context.options.run_tag
    zone = context.options.zone
    job = partial(clean_ready_days, context.days(), tag, lake.raw, lake.processed, zone)
    return runs.run_logged_stage("clean", job, lake.run_log, tag)


def load(context: Context) -> list[DayOutcome]:
    """Load processed runs into the warehouse, replacing by day, fetch window, batch or key."""
    lake = context.lake
    options = context.options
    days = context.days()
    if options.replace == "windows":
        reload_args = (
            context.target(),
            lake.quarantine,
            options.window_zone,
            options.zone,
        )
        job = partial(reload_windows, days, lake.processed, *reload_args)
    elif options.replace != "keys":
        job = partial(load_days, days, lake.processed, context.day_target())
    elif options.jdbc_url:
        raise UsageError("merge by key in the lake, and then mirror it to the database")
    else:
        job = partial(merge_days, days, lake.processed, lake.warehouse, lake.quarantine)
    return runs.run_logged_stage("load", job, lake.run_log, None)


def run(context: Context) -> list[DayOutcome]:
    """Ingest, clean and load the requested days, or catch up on those not yet loaded."""
    return runs.run_all_stages(
        context.locations(),
        *context.span(),
        context.options.run_tag,
        context.transport(),
        context.lake,
        context.day_target(),
        context.options.window_zone,
        context.options.zone,
        context.options.retry_pause,
        context.options.catch_up,
    )


def withdraw(context: Context) -> None:
    """Roll back a run loaded by batch for the requested days and exclude it from future loads."""
    context.journal().withdraw(
        run_tags(context.days(), context.options.run_tag).items()
    )


def backfill(context: Context) -> list[DayOutcome]:
    """Clean and load the requested days that are not marked as loaded in the run log."""
    return runs.backfill(
        *context.span(),
        context.options.run_tag,
        context.lake.raw,
        context.lake.processed,
        context.day_target(),
        context.lake.run_log,
        context.options.zone,
    )


def ready(context: Context) -> list[DayOutcome]:
    """Check whether a layer has readable input for the requested days, for scheduler polling."""
    layer = context.options.layer
    ready_days, not_ready = split_ready(
        getattr(context.lake, layer).readiness(context.days()), layer
    )
    return sorted(not_ready + [DayOutcome(day, Status.READY) for day in ready_days])


def refill(context: Context) -> None:
    """Refetch incomplete site-days and insert the readings missing from the warehouse table."""
    refill_missing_hours(
        *context.span(),
        context.transport(),
        context.lake.warehouse,
        context.options.window_zone,
        context.options.zone,
        context.options.retry_pause,
        context.lake.exchanges,
    )


def salvage(context: Context) -> None:
    """Repair the requested days' quarantined rows and insert those missing from the warehouse."""
    salvage_rows(context.lake.quarantine.read(context.days()), context.lake.warehouse)


def mirror(context: Context) -> None:
    """Sync the dates that differ from the lake's warehouse table to a database, or vice versa."""
    if not context.options.jdbc_url:
        raise UsageError("this command needs --jdbc-url")
    source = context.lake.warehouse
    target = context.target()
    if context.options.from_database:
        source, target = target, source
    elif not source.is_complete():
        raise UsageError(
            "the lake has no keyed table, or its last load has not finished"
        )
    sync_dates(context.days(), source, target)


def compact(context: Context) -> None:
    """Compact the requested days' run files, dropping duplicate and superseded rows."""
    upkeep.compact_days(context.days(), context.lake.processed)


def reclean(context: Context) -> None:
    """Reapply the cleaning rules to existing rows in the warehouse table."""
    upkeep.reclean_table(context.lake.warehouse)


def summarise(context: Context) -> None:
    """Refresh a table in the lake's summaries/ from the requested days' runs or raw documents."""
    name = context.options.summary
    path = context.lake.folder / f"summaries/{name}"
    if name == "distinct_counts":
        DistinctCountSketches(context.spark, path).summarise(context.documents())
        return
    summary = upkeep.DailySummary(context.spark, path)
    if not summary.table.partitions():
        summary.build(context.whole_table())
    summary.refresh(context.whole_table(), context.runs())


def follow(context: Context) -> None:
    """Start or resume a stream, storing its checkpoint and own tables under the lake's streams/."""
    spark = context.spark
    lake = context.lake
    options = context.options
    if options.jdbc_url and options.stream != "days":
        raise UsageError("only the stream 'days' can load a database")
    stream_dir = lake.folder / f"streams/{options.stream}"
    zone = options.zone
    raw = lake.raw
    processed = lake.processed
    tables_dir = f"{stream_dir}/tables"
    target = context.target()
    quarantine = lake.quarantine
    day_target = context.window_target() if options.jdbc_url else target
    tag = options.run_tag
    buckets = options.site_buckets
    streams = {
        "days": partial(
            stages.follow_days,
            raw,
            processed,
            day_target,
            quarantine,
            run_tag=tag,
            zone=zone,
        ),
        "clean": partial(stages.follow_cleaning, raw, processed, zone=zone),
        "load": partial(stages.follow_loading, processed, target, quarantine),
        "merge": partial(
            stages.follow_raw_into_table, raw, target, quarantine, zone=zone
        ),
        "means": partial(DailyMeans(spark, tables_dir, zone, buckets).follow, raw),
        "board": partial(ConditionsBoard(spark, tables_dir, zone, buckets).follow, raw),
        "alerts": partial(PoorAirAlerts(spark, tables_dir, buckets).follow, raw),
        "progress": partial(StageProgress(spark, tables_dir).follow, raw, processed),
        "volumes": partial(LandingVolumes(spark, tables_dir).follow, raw),
    }
    settings = StreamSettings(
        f"{stream_dir}/checkpoint", options.interval, options.max_bytes
    )
    streams[options.stream](settings).awaitTermination()


def analyse(context: Context) -> None:
    """Run an audit, report, map or model for the requested days and write the result as Parquet."""
    analysis, *readers = ANALYSES[context.options.analysis]
    zone_params = {"zone", "window_zone"} & set(inspect.signature(analysis).parameters)
    zone_kwargs = {name: getattr(context.options, name) for name in zone_params}
    result_df = analysis(*[read(context) for read in readers], **zone_kwargs)
    if time_cols := RESULT_TIME_COLUMNS.get(context.options.analysis):
        first_day, last_day = context.span()
        row_start, row_end = (
            F.col(name).cast("date") for name in (time_cols[0], time_cols[-1])
        )
        result_df = result_df.filter((row_start <= last_day) & (row_end >= first_day))
    result_df.write.parquet(context.options.output, compression="zstd")
