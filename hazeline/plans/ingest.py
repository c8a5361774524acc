"""Stage 1: fetch each site's daily history and land the responses in the raw layer."""

import math
import time
from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import Scratch, checkpoint
from hazeline.operators.calendar import distinct_days
from hazeline.operators.requests import REQUEST_KEY, plan_requests
from hazeline.plans.outcomes import DayOutcome, Status, left_out
from hazeline.schema import FETCH_ZONE, SITE
from hazeline.sources.exchanges import ExchangeLog
from hazeline.sources.raw import RawLayer
from hazeline.sources.service import MAX_ATTEMPTS, Transport, is_valid_response


def ingest(
    locations: DataFrame,
    first_day: date,
    last_day: date,
    raw: RawLayer,
    transport: Transport,
    window_zone: str = FETCH_ZONE,
    retry_pause_seconds: float = 0.0,
    exchanges: ExchangeLog | None = None,
) -> DataFrame:
    """Ingest a date range into the raw layer and return one status row per request.

    Downstream stages overwrite whole days, so a day lands only if all of its requests succeeded.
    It then overwrites that day's existing data; otherwise the day is left unchanged.
    """
    requests = plan_requests(locations, first_day, last_day, window_zone)
    return _fetch_and_land(requests, raw, transport, retry_pause_seconds, exchanges)


def ingest_days(
    locations: DataFrame,
    days: Collection[date],
    raw: RawLayer,
    transport: Transport,
    window_zone: str = FETCH_ZONE,
    retry_pause_seconds: float = 0.0,
    exchanges: ExchangeLog | None = None,
) -> list[DayOutcome]:
    """Ingest an arbitrary set of days and report whether each one landed."""
    if not days:
        return []
    range_requests = plan_requests(locations, min(days), max(days), window_zone)
    requests = range_requests.filter(F.col("batch_day").isin(list(days)))
    results = _fetch_and_land(requests, raw, transport, retry_pause_seconds, exchanges)
    landed = dict(results.select("batch_day", "landed").distinct().collect())
    return [
        (
            DayOutcome(day, Status.LANDED)
            if landed.get(day)
            else left_out(
                day,
                Status.NO_INPUT,
                ["unanswered_request" if day in landed else "no_sites"],
            )
        )
        for day in sorted(days)
    ]


def _fetch_and_land(
    requests: DataFrame,
    raw: RawLayer,
    transport: Transport,
    pause_seconds: float,
    exchanges: ExchangeLog | None,
) -> DataFrame:
    with Scratch(raw.spark, "ingest") as scratch:
        fetched, failed = fetch_with_retries(
            requests, transport, scratch, pause_seconds, exchanges
        )
        is_landed = ~F.col("batch_day").isin(distinct_days(failed))
        raw.land(fetched.filter(is_landed))
        results = fetched.unionByName(failed, allowMissingColumns=True)
        return checkpoint(
            results.select(
                "batch_day", *SITE, "response_id", "attempt", is_landed.alias("landed")
            )
        )


def fetch_with_retries(
    requests: DataFrame,
    transport: Transport,
    scratch: Scratch,
    pause_seconds: float = 0.0,
    exchanges: ExchangeLog | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return valid responses with their ``attempt`` number, and requests that exhausted retries.

    Each attempt sends only the pending requests. Responses are written to shared storage in
    batches, so losing an executor resends only its portion of one batch. If ``exchanges`` is
    provided, all attempts are logged to it, even if the job fails.
    """
    attempts, pending = [], requests
    try:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            for batch in _split_into_batches(
                pending, getattr(transport, "wave_requests", None)
            ):
                responses = transport.send(batch, attempt).withColumn(
                    "attempt", F.lit(attempt)
                )
                if "good" not in responses.columns:
                    responses = responses.withColumn("good", is_valid_response())
                attempts.append((attempt, scratch.keep(responses)))
            latest_responses = _union_all(
                df for number, df in attempts if number == attempt
            )
            pending = latest_responses.filter("NOT good").select(*requests.columns)
            if attempt == MAX_ATTEMPTS or pending.isEmpty():
                break
            time.sleep(pause_seconds)
    finally:
        if exchanges and attempts:
            exchanges.append(_union_all(df for _, df in attempts))
    return _union_all(df for _, df in attempts).filter("good").drop("good"), pending


def _split_into_batches(requests: DataFrame, batch_size: int | None) -> list[DataFrame]:
    n_batches = math.ceil(requests.count() / batch_size) if batch_size else 1
    bucket = F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(n_batches))
    return (
        [requests.filter(bucket == i) for i in range(n_batches)]
        if n_batches > 1
        else [requests]
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def count_landed_readings(ingest_results: DataFrame, raw: RawLayer) -> DataFrame:
    """Add ``n_readings`` to the ingest results by reading back the landed documents."""
    documents = raw.landed_requests(distinct_days(ingest_results.filter("landed")))
    return ingest_results.join(documents, ["batch_day", *SITE], "left")
