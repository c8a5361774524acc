"""Streaming queries that run against a snapshot.

Snapshot rows are replayed in two phases to mimic their original arrival: on-time data, then late
documents and reruns. The stream stops after each phase and resumes from its checkpoint for the next.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.audits.raw import is_late_arrival
from hazeline.sources.sandbox import Sandbox
from hazeline.streaming import stages
from hazeline.streaming.alerts import PoorAirAlerts
from hazeline.streaming.board import ConditionsBoard
from hazeline.streaming.control import StreamSettings
from hazeline.streaming.daily_means import DailyMeans
from hazeline.streaming.progress import StageProgress
from hazeline.streaming.volumes import LandingVolumes

# A replay writes all sites at once, so a few buckets are enough.
_NUM_BUCKETS = 4


def incremental_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean and load each day whenever one of its files arrives, and return the new table."""
    box = Sandbox(spark, snapshot)
    start_stream = partial(
        stages.follow_days, box.raw, box.processed, box.warehouse, box.quarantine
    )
    _replay(box, [_documents], start_stream)
    return box.warehouse.read()


def stream_clean_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean documents as they arrive, and return the processed layer."""
    box = Sandbox(spark, snapshot)
    _replay(box, [_documents], partial(stages.follow_cleaning, box.raw, box.processed))
    return box.processed.read(box.days_of("raw_documents")).drop("run_tag")


def stream_load_warehouse(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load run files as they arrive, and return the warehouse table."""
    box = Sandbox(spark, snapshot, "warehouse_readings", site_buckets=_NUM_BUCKETS)
    start_stream = partial(
        stages.follow_loading, box.processed, box.warehouse, box.quarantine
    )
    _replay(box, [_runs], start_stream)
    return box.warehouse.read()


def stream_raw_to_warehouse(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream raw documents directly into a new warehouse table, and return it."""
    box = Sandbox(spark, snapshot, site_buckets=_NUM_BUCKETS)
    start_stream = partial(
        stages.follow_raw_into_table, box.raw, box.warehouse, box.quarantine
    )
    _replay(box, [_documents], start_stream)
    return box.warehouse.read()


def stream_daily_means(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay all documents and return the daily aggregates per site."""
    box = Sandbox(spark, snapshot)
    means = DailyMeans(spark, box.folder / "daily_means", site_buckets=_NUM_BUCKETS)
    _replay(box, [_documents], partial(means.follow, box.raw))
    return means.read()


def stream_latest_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay all documents and return the current-conditions board."""
    box = Sandbox(spark, snapshot)
    board = ConditionsBoard(spark, box.folder / "board", site_buckets=_NUM_BUCKETS)
    _replay(box, [_documents], partial(board.follow, box.raw))
    return board.read()


def stream_poor_air_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay all documents and return the alerts for sustained poor air quality."""
    box = Sandbox(spark, snapshot)
    alerts = PoorAirAlerts(spark, box.folder / "alerts", site_buckets=_NUM_BUCKETS)
    _replay(box, [_documents], partial(alerts.follow, box.raw))
    return alerts.read()


def stream_stage_progress(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the raw and processed layers and return the progress per site and batch day."""
    box = Sandbox(spark, snapshot)
    progress = StageProgress(spark, box.folder / "progress")
    _replay(box, [_documents, _runs], partial(progress.follow, box.raw, box.processed))
    return progress.read()


def stream_landing_volumes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay all documents and return the hourly ingestion volume per site."""
    box = Sandbox(spark, snapshot)
    volumes = LandingVolumes(spark, box.folder / "volumes")
    _replay(box, [_documents], partial(volumes.follow, box.raw))
    return volumes.read()


def _replay(
    box: Sandbox,
    input_writers: list[Callable[[Sandbox, bool], None]],
    start_stream: Callable[[StreamSettings], StreamingQuery],
) -> None:
    settings = StreamSettings(box.folder / "checkpoint")
    for late in (False, True):
        for write_input in input_writers:
            write_input(box, late)
        start_stream(settings).awaitTermination()


def _documents(box: Sandbox, late: bool) -> None:
    box.raw.write_documents(
        box.table("raw_documents").filter(is_late_arrival() == late), append=True
    )


def _runs(box: Sandbox, late: bool) -> None:
    batch_day_prefix = F.replace(F.col("batch_day").cast("string"), F.lit("-"))
    is_rerun = ~F.col("run_tag").startswith(batch_day_prefix)
    box.processed.append_runs(box.table("processed_readings").filter(is_rerun == late))
