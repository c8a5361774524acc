"""Test daily reruns and run rollbacks."""

from datetime import timedelta

import pytest

from hazeline.plans.clean import run_tags
from hazeline.plans.load import load_days
from hazeline.plans.runs import clean_and_load
from hazeline.sources.journal import Journal
from hazeline.sources.table import ParquetTable
from tests.builders import (
    SUMMER_DAY,
    WINTER_DAY,
    list_data_files,
    make_df,
    reading,
    make_run_row,
    collect_sorted_values,
)

NEXT_DAY = SUMMER_DAY + timedelta(1)


def test_default_run_tag_is_scheduled_time_in_utc():
    expected = {SUMMER_DAY: "20250905T020000", WINTER_DAY: "20260115T030000"}
    assert run_tags(list(expected)) == expected


def test_rollback_restores_previous_run_then_original_rows(lake, monkeypatch):
    original_rows = [reading(f"{SUMMER_DAY} 0{hour}:00", aqi=1) for hour in (1, 2)]
    original_rows += [
        reading(WINTER_DAY, aqi=1),
        reading("2025-01-01", aqi=0, day_local="2025-09-05"),
    ]
    lake.warehouse.restore(make_df("warehouse_readings", original_rows))
    other_day_files = list_data_files(
        lake.warehouse.table.folder.path, f"filed_under={WINTER_DAY}/*"
    )
    incoming_values = [("01:00", "a", 2), ("01:00", "b", 3), ("03:00", "b", 4)]
    rows = [
        make_run_row(f"{SUMMER_DAY} {time}", tag, aqi=aqi)
        for time, tag, aqi in incoming_values
    ]
    lake.processed.append_runs(make_df("processed_readings", rows))
    journal = Journal(lake.warehouse)
    load_days([SUMMER_DAY], lake.processed, journal)
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 3, 4]

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ParquetTable, "overwrite", simulate_crash)
        journal.withdraw([(SUMMER_DAY, "b")])
    journal.ensure()
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 2]

    journal.withdraw([(SUMMER_DAY, "a")])
    files = list_data_files(lake.warehouse.table.folder.path)
    journal.withdraw([(SUMMER_DAY, "a"), (SUMMER_DAY, "b")])
    assert other_day_files and other_day_files < files == list_data_files(
        lake.warehouse.table.folder.path
    )
    load_days([SUMMER_DAY], lake.processed, lake.warehouse)
    assert collect_sorted_values(lake.warehouse.read()) == collect_sorted_values(
        make_df("warehouse_readings", original_rows)
    )


def test_rollback_rejects_run_missing_from_journal(lake):
    lake.warehouse.upsert(make_df("processed_readings", [make_run_row(SUMMER_DAY)]))
    with pytest.raises(ValueError, match="journal"):
        Journal(lake.warehouse).withdraw([(SUMMER_DAY, "a")])
