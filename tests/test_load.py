import math
import sys
from datetime import datetime, timedelta

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from hazeline.operators.spans import date_spans
from hazeline.plans import load, runs, upkeep
from hazeline.plans.clean import clean_days
from hazeline.plans.mirror import sync_dates
from hazeline.plans.salvage import salvage_rows
from hazeline.schema import READING_COLUMNS
from hazeline.sources.database import SqlTable, embedded_database
from hazeline.sources.lake import Lake
from hazeline.sources.quarantine import Quarantine
from hazeline.sources.table import ParquetTable
from tests.builders import (
    SUMMER_DAY,
    WINTER_DAY,
    list_data_files,
    document,
    make_df,
    reading,
    make_run_row,
    collect_sorted_values,
)
from tests.compare import assert_same_rows

DAYS = [SUMMER_DAY + timedelta(n) for n in range(4)]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire job."""


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield SqlTable(spark, url, connections=2)


@pytest.fixture(params=["parquet", "database"])
def target(request, lake):
    return (
        lake.warehouse
        if request.param == "parquet"
        else request.getfixturevalue("database")
    )


def make_runs_df(*rows: dict):
    return make_df("processed_readings", rows)


def test_row_with_wrong_day_is_replaced_by_stored_day_or_key(target):
    target.ensure()
    wrong_day_rows = [
        make_run_row("2025-09-01 01:00", day_local="2025-09-05"),
        make_run_row("2025-09-05 02:00", day_local="2025-09-01"),
        make_run_row("2025-09-05 03:00", day_local=None, aqi=3),
    ]
    target.replace_days(make_runs_df(*wrong_day_rows), [])
    target.replace_days(
        make_runs_df(make_run_row("2025-09-05 02:00", aqi=5)), [SUMMER_DAY]
    )
    assert collect_sorted_values(target.read(), "aqi") == [3, 5]


def test_failed_insert_leaves_database_unchanged(database):
    database.ensure()
    database.replace_days(make_runs_df(make_run_row("2025-09-05 01:00")), [SUMMER_DAY])
    too_long_df = make_runs_df(make_run_row("2025-09-05 02:00", aqi_category="x" * 60))
    with pytest.raises(Py4JJavaError):
        database.replace_days(too_long_df, [SUMMER_DAY])
    assert collect_sorted_values(database.read(), "ts_local") == [
        datetime(2025, 9, 5, 1)
    ]


def test_database_round_trips_edge_case_values(database):
    concentrations = {
        "co_ugm3": math.nan,
        "no_ugm3": math.inf,
        "o3_ugm3": -math.inf,
        "so2_ugm3": 5e-324,
    }
    rows = [
        reading(
            "2026-03-08 02:30:00.000001", aqi_category=" Помірний ", **concentrations
        ),
        reading("2026-03-08 03:30:00.000001", aqi_category="\U0001f32b" * 16, aqi=None),
        reading("2025-11-02 01:30:59.999999", aqi_category="", day_local=None),
    ]
    database.ensure()
    database.replace_days(make_runs_df(*rows), [])
    assert_same_rows(database.read(), make_df("warehouse_readings", rows))


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="schema.table"):
        SqlTable(spark, "jdbc:derby:memory:unused", "ods.readings; DROP TABLE readings")


@pytest.mark.parametrize("old_files_gone", [False, True])
def test_load_recovers_on_restart_after_crash_during_swap(
    lake, monkeypatch, old_files_gone
):
    existing_rows = [
        reading("2026-01-14 12:00", aqi=1),
        reading("2026-01-15 12:00", aqi=2),
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    lake.processed.append_runs(
        make_runs_df(make_run_row("2026-01-14 23:00", day=WINTER_DAY, aqi=3))
    )
    original_overwrite = ParquetTable.overwrite

    def simulate_crash(table, df, *args):
        if old_files_gone:
            original_overwrite(table, df.limit(0), *args)
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(ParquetTable, "overwrite", simulate_crash)
        load.load_days([WINTER_DAY], lake.processed, lake.warehouse)

    load.load_days([WINTER_DAY], lake.processed, lake.warehouse)
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 3]
    lake.warehouse.upsert(make_runs_df(make_run_row("2026-01-14 12:00", aqi=4)))
    lake.warehouse.ensure()
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [3, 4]


def test_reloading_winter_window_preserves_first_hour_of_next_batch(lake):
    days = [WINTER_DAY + timedelta(n) for n in (-1, 0, 1)]
    lake.raw.write_documents(make_df("raw_documents", [document(day) for day in days]))
    runs.clean_and_load(days, "a", lake.raw, lake.processed, lake.warehouse)
    next_day_files = list_data_files(
        lake.warehouse.table.folder.path, f"filed_under={days[2]}/*"
    )

    lake.raw.write_documents(
        make_df("raw_documents", [document(WINTER_DAY, [5], aqi=4)])
    )
    clean_days([WINTER_DAY], "a", lake.raw, lake.processed)
    load.reload_windows([WINTER_DAY], lake.processed, lake.warehouse, lake.quarantine)

    assert lake.warehouse.read().count() == 24 + 1 + 24
    winter_day_rows = collect_sorted_values(
        lake.warehouse.read_dates([WINTER_DAY]), "ts_local_str", "aqi"
    )
    assert winter_day_rows == [("2026-01-15 04:00:00", 4), ("2026-01-15 23:00:00", 2)]
    assert next_day_files and next_day_files < list_data_files(
        lake.warehouse.table.folder.path
    )


def test_reload_windows_supports_database_target(lake, database):
    database.ensure()
    timestamps = [
        "2026-01-14 22:00",
        "2026-01-14 23:00",
        "2026-01-15 22:59:59.5",
        "2026-01-15 23:00",
    ]
    database.replace_days(
        make_runs_df(*[make_run_row(ts, aqi=n) for n, ts in enumerate(timestamps)]), []
    )
    lake.processed.append_runs(make_runs_df(make_run_row("2026-01-15 12:00", aqi=5)))
    load.reload_windows([WINTER_DAY], lake.processed, database, lake.quarantine)
    assert collect_sorted_values(database.read(), "aqi") == [0, 3, 5]


def test_syncs_only_differing_dates_in_either_direction(lake, database):
    shared_row = reading(DAYS[0], co_ugm3=math.nan)
    lake_rows = [shared_row, reading(DAYS[1], co_ugm3=1.0), reading(DAYS[2])]
    lake.warehouse.restore(make_df("warehouse_readings", lake_rows))
    database.ensure()
    database.replace_days(
        make_runs_df(shared_row, reading(DAYS[1], no_ugm3=1.0), reading(DAYS[3])), []
    )

    comparison_df = sync_dates(DAYS, lake.warehouse, database)
    assert (
        collect_sorted_values(comparison_df.filter("differs"), "local_date") == DAYS[1:]
    )
    assert_same_rows(database.read(), lake.warehouse.read())

    database.replace_days(make_runs_df(reading(DAYS[2], aqi=5)), [])
    comparison_df = sync_dates(DAYS, database, lake.warehouse)
    assert collect_sorted_values(comparison_df.filter("differs"), "local_date") == [
        DAYS[2]
    ]
    assert_same_rows(lake.warehouse.read(), database.read())


def test_salvage_inserts_repaired_rows_for_known_sites_without_overwriting(lake):
    lake.warehouse.restore(
        make_df("warehouse_readings", [reading("2025-09-05 01:00", aqi=1)])
    )
    base_row = {
        "batch_day": SUMMER_DAY,
        "run_tag": "a",
        "lat": "50,45",
        "lon": "30.52",
        "aqi": "4",
    }
    # These malformed strings are synthetic.
    malformed_fields = [
        {"ts_local_str": "2025-09-05 01:00:00 local"},
        {"ts_local": "at 2025-09-05T02:00:00", "aqi_category": "x" * 30},
        {"ts_local": "2025-09-05 03:00:00", "lat": "12,5"},
        {"ts_local": "2025"},
    ]
    quarantined_df = make_df(
        "drifted_readings", [base_row | overrides for overrides in malformed_fields]
    )
    inserted_df = salvage_rows(quarantined_df, lake.warehouse)
    assert collect_sorted_values(inserted_df, "ts_local_str", "aqi_category") == [
        ("2025-09-05 02:00:00", "Poor")
    ]
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 4]


def test_summary_refresh_is_idempotent_and_skips_other_weeks(spark, tmp_path):
    timestamps = ["2025-09-05 01:00", "2025-09-05 02:00", "2026-01-15 01:00"]
    existing_df = make_df(
        "warehouse_readings", [reading(ts, pm25_ugm3=2.0) for ts in timestamps]
    )
    summary = upkeep.DailySummary(spark, str(tmp_path))
    summary.build(existing_df)
    other_week_files = list_data_files(tmp_path, "week_start=2026-*")
    for _ in range(2):
        summary.refresh(
            existing_df, make_runs_df(make_run_row(timestamps[0], pm25_ugm3=6.0))
        )
        actual = collect_sorted_values(
            summary.read(), "n_readings", "mean_pm25", "refreshed"
        )
        assert actual == [(1, 2.0, False), (2, 4.0, True)]
    assert other_week_files and other_week_files < list_data_files(tmp_path)


def test_merging_same_corrections_again_rewrites_no_files(lake):
    existing_rows = [
        reading(f"2025-09-05 0{hour}:00", co_ugm3=math.nan) for hour in (1, 2, 3)
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    corrections_df = make_runs_df(
        make_run_row("2025-09-05 02:00", co_ugm3=math.nan),
        make_run_row("2025-09-05 03:00"),
        make_run_row("2025-09-05 04:00"),
        make_run_row("2025-09-05 05:00", lon=None),
    )
    changed_df = load.merge_corrections(corrections_df, lake.warehouse, lake.quarantine)
    files = list_data_files(lake.warehouse.table.folder.path)

    assert collect_sorted_values(changed_df, "outcome") == ["inserted", "updated"]
    assert load.merge_corrections(
        corrections_df, lake.warehouse, lake.quarantine
    ).isEmpty()
    assert list_data_files(lake.warehouse.table.folder.path) == files
    assert lake.warehouse.read().count() == 4
    assert collect_sorted_values(lake.quarantine.read(), "reason") == ["no_lon"]


def test_corrected_run_clears_quarantine_for_its_day(spark, lake):
    base_row = {
        "batch_day": SUMMER_DAY,
        "run_tag": "a",
        "ts_local": "2025-09-05T01:00:00",
        "lon": "1",
    }
    malformed_df, corrected_df = (
        make_df("drifted_readings", [base_row | {"lat": lat}] * 2)
        for lat in ("1,5", "1.5")
    )
    quarantine = Quarantine(spark, lake.folder / "as-delivered", malformed_df.schema)

    load.load_valid_rows(malformed_df, lake.warehouse, quarantine)
    assert (
        collect_sorted_values(quarantine.read(), "lat", "reason")
        == [("1,5", "no_lat")] * 2
    )
    load.load_valid_rows(corrected_df, lake.warehouse, quarantine)
    assert quarantine.read().isEmpty()
    assert collect_sorted_values(lake.warehouse.read(), "lat") == [1.5]


def test_catalog_table_reflects_each_load(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "air.readings")
    lake.warehouse.ensure()
    assert spark.table("air.readings").columns[:15] == list(READING_COLUMNS)
    for aqi, days in ((1, DAYS[:1]), (3, DAYS[:2])):
        lake.warehouse.replace_days(
            make_runs_df(*[make_run_row(day, aqi=aqi) for day in days]), days
        )
        assert collect_sorted_values(spark.table("air.readings"), "aqi") == [aqi] * len(
            days
        )


def test_reclean_moves_row_to_correct_partition_and_skips_clean_days(lake):
    existing_rows = [
        reading("2025-09-05 01:00", day_local="2025-09-04", co_ugm3=math.inf, aqi=9),
        reading("2025-09-06 01:00", aqi_category="Fair"),
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    clean_day_files = list_data_files(
        lake.warehouse.table.folder.path, "filed_under=2025-09-06/*"
    )

    assert upkeep.reclean_table(lake.warehouse).count() == 1
    assert upkeep.reclean_table(lake.warehouse).count() == 0
    assert collect_sorted_values(lake.warehouse.table.read(), "filed_under") == DAYS[:2]
    assert clean_day_files and clean_day_files < list_data_files(
        lake.warehouse.table.folder.path
    )


ROW_STRATEGY = st.tuples(
    st.sampled_from([22, 23, 24, 25]), st.sampled_from("abc"), st.integers(1, 5)
)


@given(
    deliveries=st.lists(
        st.lists(ROW_STRATEGY, min_size=3, max_size=6), min_size=2, max_size=3
    )
)
def test_merge_versions_is_independent_of_arrival_order(
    spark, tmp_path_factory, deliveries
):
    table = Lake(spark, str(tmp_path_factory.mktemp("lake"))).warehouse
    start = datetime(2025, 9, 5)
    for batch in deliveries:
        rows = [
            make_run_row(start + timedelta(hours=h), tag, aqi=aqi)
            for h, tag, aqi in batch
        ]
        table.merge_versions(make_runs_df(*rows), ["batch_day", "run_tag"], DAYS[:2])

    lowest_priority_first = sorted(
        sum(deliveries, []), key=lambda row: (row[1], -row[2])
    )
    expected = {
        start + timedelta(hours=hour): aqi for hour, _, aqi in lowest_priority_first
    }
    assert collect_sorted_values(table.read(), "ts_local", "aqi") == sorted(
        expected.items()
    )


def test_rows_with_wrong_day_share_one_partition_untouched_by_other_loads(lake):
    existing_rows = [
        reading(day, day_local=f"2020-01-0{n}") for n, day in enumerate(DAYS, 1)
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    files = list_data_files(lake.warehouse.table.folder.path)
    lake.warehouse.replace_days(make_runs_df(make_run_row(WINTER_DAY)), [WINTER_DAY])
    assert len(files) == 1 and files < list_data_files(lake.warehouse.table.folder.path)
    assert collect_sorted_values(lake.warehouse.read_dates([DAYS[1]]), "day_local") == [
        "2020-01-02"
    ]


def test_reopened_table_keeps_original_bucket_count(spark, lake):
    rows = [make_run_row(SUMMER_DAY, site=(float(n), 1.0)) for n in range(6)]
    lake.warehouse.upsert(make_runs_df(*rows))
    reopened_table = Lake(spark, lake.folder.path, site_buckets=3).warehouse
    reopened_table.upsert(make_runs_df(*[row | {"aqi": 5} for row in rows[:2]]))
    assert collect_sorted_values(reopened_table.read(), "aqi") == [2, 2, 2, 2, 5, 5]


def test_standard_sql_dialect_replaces_rows_by_day_span_and_key(spark):
    table = SqlTable(spark, "jdbc:unused")

    def stage_and_swap(conn, timestamps: list[str], aqi: int, **delete_filters) -> None:
        conn.execute(table.staging_statement("ods.stage"))
        insert_sql = "INSERT INTO ods.stage (day_local, ts_local, lat, lon, aqi) VALUES (?, ?, 1, 2, ?)"
        conn.executemany(insert_sql, [(ts[:10], ts, aqi) for ts in timestamps * 2])
        for statement in table.swapping_statements("ods.stage", **delete_filters):
            conn.execute(statement)
        conn.execute("DROP TABLE ods.stage")

    with duckdb.connect() as conn:
        for statement in ["CREATE SCHEMA ods", *table.creating_statements()]:
            conn.execute(statement)
        timestamps = [f"{day} 01:02:03.5" for day in DAYS]
        stage_and_swap(conn, timestamps, 1)
        stage_and_swap(
            conn, timestamps[2:3], 4, days=DAYS[:1], spans=date_spans(DAYS[1:2])
        )
        relation = conn.sql(table.reading_statement())
        actual = relation.select("ts_local::VARCHAR, ts_day, ts_minute, aqi").fetchall()
        assert sorted(actual) == [(timestamps[2], 7, 2, 4), (timestamps[3], 8, 2, 1)]
        assert "day_local" in str(
            conn.sql("SELECT sql FROM duckdb_indexes()").fetchall()
        )


def test_database_round_trips_extreme_floats_and_rejects_reserved_values(database):
    max_float = sys.float_info.max
    values = [-math.inf, -max_float, max_float, math.inf]
    rows = [
        make_run_row(f"{SUMMER_DAY} 0{n}:00", co_ugm3=value)
        for n, value in enumerate(values)
    ]
    database.ensure()
    database.replace_days(make_runs_df(*rows), [SUMMER_DAY])
    reserved_value_row = make_run_row(
        f"{SUMMER_DAY} 05:00", co_ugm3=math.nextafter(max_float, 0)
    )
    with pytest.raises(SparkRuntimeException, match="co_ugm3 holds a number"):
        database.replace_days(make_runs_df(reserved_value_row), [SUMMER_DAY])
    assert collect_sorted_values(database.read(), "co_ugm3") == values
