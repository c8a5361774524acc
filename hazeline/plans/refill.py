"""Fill gaps in the keyed table by refetching only the incomplete site-days from the API."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import local_date
from hazeline.functions.values import valid_aqi
from hazeline.lineage import Scratch, checkpoint
from hazeline.operators.calendar import days_between
from hazeline.operators.cleaning import local_readings, add_text_columns
from hazeline.operators.conform import conform_to_schema
from hazeline.operators.constraints import all_not_null
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.operators.documents import parse_documents
from hazeline.operators.requests import with_fetch_window
from hazeline.plans.ingest import fetch_with_retries
from hazeline.reports.coverage import refetch_plan
from hazeline.schema import FETCH_ZONE, KEY, LOCAL_ZONE, MEASURES, SITE
from hazeline.sources.exchanges import ExchangeLog
from hazeline.sources.service import Transport
from hazeline.sources.warehouse import Warehouse


def refill_missing_hours(
    first_day: date,
    last_day: date,
    transport: Transport,
    target: Warehouse,
    window_zone: str = FETCH_ZONE,
    zone: str = LOCAL_ZONE,
    retry_pause_seconds: float = 0.0,
    exchanges: ExchangeLog | None = None,
) -> DataFrame:
    """Fetch, upsert and return readings with a valid AQI that are missing from the date range.

    A site is expected to have data from its first to its last date in the full table, including
    dates on which it has no readings at all.

    Stored readings with a valid AQI are never overwritten, and a failed request leaves its gap for
    the next run. The raw and processed layers are not updated, so reloading a day reverts the fill.
    """
    target.ensure()
    stored = target.read_dates(days_between(first_day, last_day))
    in_range = F.col("local_date").between(first_day, last_day)
    requests = _covering_requests(
        refetch_plan(target.read(), zone).filter(in_range), window_zone
    )
    with Scratch(target.spark, "refill") as scratch:
        responses, _ = fetch_with_retries(
            requests, transport, scratch, retry_pause_seconds, exchanges
        )
        documents = parse_documents(responses.select("batch_day", "body"), "body")
        incoming = local_readings(documents, zone).filter(
            all_not_null(*KEY, "aqi")
            & F.col("ts_local").cast("date").between(first_day, last_day)
        )
        deduped = first_per_key(
            incoming, KEY, precedence_order(["batch_day"], MEASURES)
        )
        missing = deduped.join(
            stored.filter(valid_aqi().isNotNull()), list(KEY), "left_anti"
        )
        new_rows = checkpoint(conform_to_schema(add_text_columns(missing), keep=()))
    target.upsert(new_rows)
    return new_rows


def _covering_requests(site_days: DataFrame, window_zone: str) -> DataFrame:
    """Build a request for each fetch window that overlaps a local day (two per day in winter)."""
    bounds = [local_date(F.col(name), window_zone) for name in ("start_ts", "end_ts")]
    batches = site_days.select(*SITE, F.explode(F.sequence(*bounds)).alias("batch_day"))
    return with_fetch_window(batches.distinct(), window_zone)
