"""Streaming versions of the clean and load stages, triggered as files arrive."""

import hashlib
import operator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.calendar import distinct_days
from hazeline.operators.cleaning import local_readings, add_text_columns
from hazeline.operators.conform import prepare_for_load
from hazeline.operators.constraints import (
    all_not_null,
    get_rejected_source_rows,
    filter_valid_rows,
)
from hazeline.operators.dedup import find_new_rows
from hazeline.operators.skew import join_lookup
from hazeline.plans.clean import clean_ready_days, new_run_tag, run_tags
from hazeline.plans.load import load_valid_days
from hazeline.plans.outcomes import Status, days_with
from hazeline.plans.targets import DayTarget
from hazeline.schema import KEY, LOCAL_ZONE, MEASURES, RUN_SCHEMA, SITE
from hazeline.sources.files import run_concurrently
from hazeline.sources.journal import Journal
from hazeline.sources.processed import PROCESSED_ROW_SCHEMA, ProcessedLayer
from hazeline.sources.quarantine import Quarantine
from hazeline.sources.raw import RawLayer
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.control import StreamSettings


def follow_days(
    raw: RawLayer,
    processed: ProcessedLayer,
    target: DayTarget,
    quarantine: Quarantine,
    settings: StreamSettings,
    run_tag: str | None = None,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Clean and reload a whole day whenever one of its raw files arrives.

    A micro-batch is not a whole day, so the stream only identifies changed days, which are re-read
    in full. An unreadable day is retried when its next file arrives. A Parquet table is loaded
    through its journal and invalid rows are quarantined, so arrival order does not matter.
    """
    if isinstance(target, Warehouse):
        target = Journal(target, spare_neighbours=True)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        clean_outcomes = clean_ready_days(
            distinct_days(batch_df), run_tag, raw, processed, zone
        )
        days = days_with(clean_outcomes, Status.CLEANED)
        load_valid_days(days, processed, target, quarantine, run_tags(days, run_tag))

    return settings.start(raw.arrivals(settings.max_bytes_per_trigger), process_batch)


def follow_cleaning(
    raw: RawLayer,
    processed: ProcessedLayer,
    settings: StreamSettings,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Append each micro-batch's cleaned readings as a run, skipping those stored for their batch day."""
    dedup_cols = ["batch_day", *KEY, *MEASURES]
    documents = raw.read_stream(settings.max_bytes_per_trigger)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing = processed.read(distinct_days(batch_df))
        new_rows = find_new_rows(batch_df, filter_to_incoming_sites(existing, batch_df))
        tagged_rows = add_text_columns(new_rows).withColumn(
            "run_tag", F.lit(new_run_tag())
        )
        processed.append_runs(tagged_rows.select(*PROCESSED_ROW_SCHEMA.names))

    return settings.start(
        local_readings(documents, zone).select(*dedup_cols), process_batch
    )


def filter_to_incoming_sites(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Semi-join existing rows to the incoming sites, using a hash key so null coordinates match."""
    site_hash = F.xxhash64(*SITE).alias("_site")
    incoming_sites = incoming.select(site_hash).distinct()
    return join_lookup(
        existing.select("*", site_hash), incoming_sites, ["_site"], "ts_local", "semi"
    ).drop("_site")


def follow_loading(
    processed: ProcessedLayer,
    target: Warehouse,
    quarantine: Quarantine,
    settings: StreamSettings,
) -> StreamingQuery:
    """Replace days as their run files arrive; newer runs take precedence over late older ones.

    Each file is read with its own schema and cast to the declared one to tolerate schema drift.
    The stream identifies its own rows by a hash of its checkpoint path.
    """
    target.ensure()
    writer_id = (
        f"stream {hashlib.sha256(settings.checkpoint.encode()).hexdigest()[:12]}"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        files = processed.arrived_files(batch_df)
        runs = processed.read_files(files, delivered=True)
        days = {file.batch_day for file in files}
        quarantine_rejected = partial(quarantine.add, get_rejected_source_rows(runs))
        merge_valid = partial(
            target.merge_versions,
            filter_valid_rows(prepare_for_load(runs)),
            RUN_SCHEMA.names,
            days,
            writer_id,
        )
        run_concurrently(
            target.spark, operator.call, [quarantine_rejected, merge_valid]
        )

    return settings.start(
        processed.arrivals(settings.max_bytes_per_trigger), process_batch
    )


def follow_raw_into_table(
    raw: RawLayer,
    target: Warehouse,
    quarantine: Quarantine,
    settings: StreamSettings,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Clean incoming documents and upsert by key, keeping the row with the latest ``landed_at``."""
    target.ensure()
    documents = raw.read_stream(settings.max_bytes_per_trigger)
    readings = local_readings(documents, zone).select(
        "batch_day", "landed_at", *KEY, *MEASURES
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming = add_text_columns(batch_df).withColumns(
            {"aqi": F.col("aqi").cast("int"), "run_tag": F.lit(None).cast("string")}
        )
        has_key = all_not_null(*KEY)
        quarantine_rejected = partial(
            quarantine.add, get_rejected_source_rows(incoming.filter(~has_key))
        )
        merge_valid = partial(
            target.merge_versions, incoming.filter(has_key), ["landed_at"]
        )
        run_concurrently(
            target.spark, operator.call, [quarantine_rejected, merge_valid]
        )

    return settings.start(readings, process_batch)
