"""Stage 3: load processed runs into the keyed table.

``load_days`` is the standard load and is all-or-nothing per day. The other loads quarantine
invalid rows and load the rest.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.operators.calendar import distinct_days, reading_dates
from hazeline.operators.changes import detect_changes
from hazeline.operators.conform import prepare_for_load
from hazeline.operators.constraints import (
    WIDTH_RULES,
    get_rejected_source_rows,
    get_rejected_rows,
    rejection_reason,
    filter_valid_rows,
)
from hazeline.operators.dedup import get_latest_per_key
from hazeline.plans.outcomes import DayOutcome, Status, left_out, split_ready
from hazeline.plans.targets import FetchWindowTarget, DayTarget, KeyedTable
from hazeline.schema import FETCH_ZONE, KEY, LOCAL_ZONE
from hazeline.sources.processed import ProcessedLayer, RunFile
from hazeline.sources.quarantine import Quarantine
from hazeline.sources.warehouse import (
    Warehouse,
    filter_by_dates,
    explode_candidate_dates,
)


def load_days(
    days: Collection[date],
    processed: ProcessedLayer,
    target: DayTarget,
    tags: Mapping[date, str] | None = None,
) -> list[DayOutcome]:
    """Overwrite each ready, valid day with all of its runs, or only those in ``tags``.

    Days that are not ready or fail validation are left unchanged. The load is idempotent.
    A single aggregation over a few columns finds each day's rule violations and affected dates.
    """
    target.ensure()
    ready_days, skipped, files = _list_ready_files(days, processed, tags)
    incoming = prepare_for_load(processed.read_files(files))
    summary = (
        incoming.select("batch_day", rejection_reason(), explode_candidate_dates())
        .distinct()
        .collect()
    )
    violations = defaultdict(set)
    for day, rule, _ in summary:
        violations[day] |= {rule} - {None}
    rejected = _find_rejected_days(incoming, violations)
    valid_days = sorted(set(ready_days) - {outcome.batch_day for outcome in rejected})
    if valid_days:
        dates = {
            affected_date for day, _, affected_date in summary if day in valid_days
        }
        target.replace_days(
            incoming.filter(F.col("batch_day").isin(valid_days)), valid_days, dates
        )
    return sorted(
        skipped + rejected + [DayOutcome(day, Status.LOADED) for day in valid_days]
    )


def _list_ready_files(
    days: Collection[date],
    processed: ProcessedLayer,
    tags: Mapping[date, str] | None = None,
) -> tuple[list[date], list[DayOutcome], list[RunFile]]:
    """Return ready days, outcomes for skipped days and files to read, listing files only once."""
    files = processed.files(days, tags)
    ready_days, skipped = split_ready(processed.readiness(days, files), "processed")
    return ready_days, skipped, [file for file in files if file.batch_day in ready_days]


def _find_rejected_days(
    df: DataFrame, violations: Mapping[date, set[str]]
) -> list[DayOutcome]:
    """Return outcomes for batch days that would store an incomplete key or an oversized string.

    A row with an oversized string is ignored if deduplication removes it. That check requires a
    shuffle, so it runs only for days with a length violation.
    """
    to_recheck = [
        day for day, rules in violations.items() if rules & WIDTH_RULES.keys()
    ]
    reasons = {
        day: rules
        for day, rules in violations.items()
        if rules and day not in to_recheck
    }
    if to_recheck:
        deduped = get_latest_per_key(
            df.filter(F.col("batch_day").isin(to_recheck)), ["batch_day", *KEY]
        )
        reasons |= (
            get_rejected_rows(deduped)
            .groupBy("batch_day")
            .agg(F.collect_set("reason"))
            .collect()
        )
    return [left_out(day, Status.REFUSED, rules) for day, rules in reasons.items()]


def reload_windows(
    days: Collection[date],
    processed: ProcessedLayer,
    target: KeyedTable,
    quarantine: Quarantine,
    window_zone: str = FETCH_ZONE,
    zone: str = LOCAL_ZONE,
) -> list[DayOutcome]:
    """Overwrite each ready batch's fetch window with its valid rows and quarantine the rest."""
    return load_valid_days(
        days, processed, FetchWindowTarget(target, window_zone, zone), quarantine
    )


def load_valid_days(
    days: Collection[date],
    processed: ProcessedLayer,
    target: DayTarget,
    quarantine: Quarantine,
    tags: Mapping[date, str] | None = None,
) -> list[DayOutcome]:
    """Overwrite the ready days with their valid rows and quarantine the invalid rows."""
    target.ensure()
    ready_days, skipped, files = _list_ready_files(days, processed, tags)
    if ready_days:
        runs = processed.read_files(files, delivered=True)
        quarantine.replace_days(get_rejected_source_rows(runs), ready_days)
        target.replace_days(filter_valid_rows(prepare_for_load(runs)), ready_days)
    return sorted(skipped + [DayOutcome(day, Status.LOADED) for day in ready_days])


def merge_days(
    days: Collection[date],
    processed: ProcessedLayer,
    target: Warehouse,
    quarantine: Quarantine,
) -> list[DayOutcome]:
    """Merge all runs of the ready days as corrections."""
    ready_days, skipped, files = _list_ready_files(days, processed)
    merge_corrections(processed.read_files(files, delivered=True), target, quarantine)
    return sorted(skipped + [DayOutcome(day, Status.LOADED) for day in ready_days])


def merge_corrections(
    runs: DataFrame, target: Warehouse, quarantine: Quarantine
) -> DataFrame:
    """Upsert readings by key, without deletes, and return the changed keys with their ``outcome``.

    Only new or changed rows are written, so repeating a merge rewrites no partitions.
    """
    target.ensure()
    quarantine.replace_days(get_rejected_source_rows(runs), distinct_days(runs))
    valid_rows = target.withdrawals.skip(filter_valid_rows(prepare_for_load(runs)))
    stored = target.read_dates(reading_dates(valid_rows))
    changes = checkpoint(detect_changes(get_latest_per_key(valid_rows), stored))
    target.upsert(changes)
    outcome = F.when(F.col("change_type") == "insert", "inserted").otherwise("updated")
    return changes.select(*KEY, outcome.alias("outcome"))


def load_valid_rows(runs: DataFrame, target: DayTarget, quarantine: Quarantine) -> None:
    """Overwrite the runs' days with their valid rows and quarantine invalid rows unmodified."""
    target.ensure()
    days = distinct_days(runs)
    source_row = F.struct(*runs.drop("batch_day", "run_tag").columns)
    quarantine.replace_days(
        get_rejected_source_rows(runs.withColumn("delivered", source_row)), days
    )
    target.replace_days(filter_valid_rows(prepare_for_load(runs)), days)


def preview_load(runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry run: return the keys that overwriting the runs' days would insert, update or delete."""
    days = distinct_days(runs)
    valid_rows = filter_valid_rows(prepare_for_load(runs))
    stored_in_scope = filter_by_dates(stored, reading_dates(valid_rows), days)
    changes = detect_changes(get_latest_per_key(valid_rows), stored_in_scope, days)
    return changes.select(*KEY, "change_type", "changed_columns")
