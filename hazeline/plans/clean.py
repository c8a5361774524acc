"""Stage 2: clean raw documents and write them to the processed layer as a single run."""

from collections.abc import Collection
from datetime import date, datetime, time, timezone
from functools import partial
from zoneinfo import ZoneInfo

from hazeline.operators.cleaning import clean_documents
from hazeline.plans.outcomes import DayOutcome, Status, split_ready
from hazeline.schema import LOCAL_ZONE
from hazeline.sources.processed import ProcessedLayer
from hazeline.sources.raw import RawLayer

# Each day's run is scheduled for this time.
SCHEDULED_AT = time(5, tzinfo=ZoneInfo(LOCAL_ZONE))

_TAG_FORMAT = "%Y%m%dT%H%M%S"


def new_run_tag() -> str:
    """Return the current UTC time as a run tag. Tags sort chronologically."""
    return datetime.now(timezone.utc).strftime(_TAG_FORMAT)


def run_tags(days: Collection[date], run_tag: str | None = None) -> dict[date, str]:
    """Map each day to ``run_tag``, defaulting to its scheduled UTC time (stable across reruns)."""
    scheduled = {
        day: datetime.combine(day, SCHEDULED_AT).astimezone(timezone.utc)
        for day in days
    }
    return {day: run_tag or ts.strftime(_TAG_FORMAT) for day, ts in scheduled.items()}


def clean_days(
    days: Collection[date],
    run_tag: str | None,
    raw: RawLayer,
    processed: ProcessedLayer,
    zone: str = LOCAL_ZONE,
) -> None:
    """Clean the given days in one job. Malformed JSON fails the job before any overwrite.

    Reusing a tag overwrites its previous output, while a new tag adds a run to each day; see
    ``run_tags`` for the default. A day with no documents raises an error, because loading its
    empty run would delete that day's rows from the table.
    """
    missing_days = sorted(set(days) - set(raw.days(days)))
    if missing_days:
        raise FileNotFoundError(
            f"no raw documents for {', '.join(map(str, missing_days))}"
        )
    readings = clean_documents(raw.read(days), zone, partial(raw.sample, days))
    processed.write_run(readings, run_tags(days, run_tag), days, gathered=True)


def clean_ready_days(
    days: Collection[date],
    run_tag: str | None,
    raw: RawLayer,
    processed: ProcessedLayer,
    zone: str = LOCAL_ZONE,
    checked: Collection[date] = (),
) -> list[DayOutcome]:
    """Clean the days whose raw input exists and is readable, and return every day's outcome.

    Days in ``checked`` are known to be readable (e.g. just ingested) and skip the readiness check.
    """
    ready_days, skipped = [day for day in days if day in checked], []
    if unchecked_days := [day for day in days if day not in checked]:
        readable_days, skipped = split_ready(raw.readiness(unchecked_days), "raw")
        ready_days += readable_days
    if ready_days:
        clean_days(ready_days, run_tag, raw, processed, zone)
    return sorted(skipped + [DayOutcome(day, Status.CLEANED) for day in ready_days])
