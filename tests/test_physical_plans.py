"""Test physical plan properties that determine execution cost on a cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest

from hazeline.audits import queries as audits
from hazeline.operators import queries as operators
from hazeline.operators.cleaning import clean_documents
from hazeline.plans.load import preview_load
from hazeline.reports import queries as reports
from hazeline.spatial import queries as spatial
from hazeline.spatial import stand_ins
from tests.builders import (
    SUMMER_DAY,
    WINTER_DAY,
    document,
    make_df,
    reading,
    make_run_row,
)

EXPECTED_SHUFFLES = {
    operators.scan_raw_json: 0,
    operators.tolerant_cast: 0,
    operators.distinct_readings: 1,
    operators.keep_first_rank: 1,
    operators.request_plan: 2,
    audits.key_conflicts: 2,
    audits.reconcile_layers: 2,
    audits.approx_heavy_sites: 1,
    reports.dominant_pollutant: 0,
    reports.rolling_means: 1,
    reports.reading_gaps: 2,
    reports.fill_hourly_series: 2,
    spatial.daily_grid_map: 2,
}


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_query_runs_in_jvm_with_expected_shuffle_count(spark, snapshot, query):
    plan = explain_plan(query(spark, snapshot))
    assert plan.count("Exchange ") == EXPECTED_SHUFFLES[query]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_duplicate_keys_are_dropped_before_shuffle(spark, snapshot):
    _, pre_shuffle_plan = explain_plan(
        operators.keep_first_rank(spark, snapshot)
    ).split("Exchange ")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, snapshot):
    plan = explain_plan(reports.poor_air_episodes(spark, snapshot), "formatted")
    assert "In(aqi, [4,5])" in plan
    assert "co_ugm3" not in plan


def test_cleaning_one_day_scans_only_its_partition_and_shuffles_once(lake):
    lake.raw.write_documents(
        make_df("raw_documents", map(document, (SUMMER_DAY, WINTER_DAY)))
    )
    readings_df = clean_documents(lake.raw.read([WINTER_DAY]))
    assert [str(WINTER_DAY) in file for file in readings_df.inputFiles()] == [True]
    assert explain_plan(readings_df).count("Exchange ") == 1
    assert "Python" not in explain_plan(readings_df)


def test_reading_one_warehouse_date_scans_only_its_partition(lake):
    lake.warehouse.restore(
        make_df("warehouse_readings", map(reading, (SUMMER_DAY, WINTER_DAY)))
    )
    files = lake.warehouse.read_dates([WINTER_DAY]).inputFiles()
    assert [str(WINTER_DAY) in file for file in files] == [True]


def test_load_preview_prunes_unaffected_partitions(lake):
    lake.warehouse.restore(
        make_df("warehouse_readings", map(reading, (SUMMER_DAY, WINTER_DAY)))
    )
    runs_df = make_df("processed_readings", [make_run_row(WINTER_DAY)])
    plan = explain_plan(
        preview_load(runs_df, lake.warehouse.read_partitioned()), "formatted"
    )
    assert re.search(
        r"PartitionFilters: \[.*filed_under#\d+ IN \(2026-01-15,9999-12-31\)", plan
    )


@pytest.mark.parametrize(
    "compare", [stand_ins.nearest_sites, stand_ins.fill_from_neighbours]
)
def test_neighbour_join_key_uses_day_instead_of_hour(compare):
    rows = [reading(SUMMER_DAY, (50.0, lon), pm25_ugm3=1.0) for lon in (30.0, 30.1)]
    plan = explain_plan(compare(make_df("warehouse_readings", rows)))
    assert re.search(r"Join .*\bday#", plan)
    assert not re.search(r"(Join|Exchange) .*\bhour#", plan)
