"""Test cases the SQL parity tests do not cover: large-group code paths and sketches."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from hazeline.audits import queries as audits
from hazeline.audits.volumes import DistinctCountSketches, heavy_sites
from hazeline.operators.sql import FLAT_READINGS_SQL
from hazeline.reports import distributions, network, queries, sql
from hazeline.reports.coverage import stuck_values
from hazeline.reports.quantiles import QUANTILES
from hazeline.reports.timelines import rolling_means
from hazeline.sources.snapshot import read_stored_readings
from tests.awkward import write_snapshot
from tests.builders import (
    SUMMER_DAY,
    WINTER_DAY,
    document,
    make_df,
    reading,
    collect_sorted_values,
)
from tests.compare import assert_matches_sql, run_sql

START = datetime(2025, 9, 5)


@pytest.mark.parametrize(
    "report, statement",
    [
        (distributions.monthly_percentiles, sql.MONTHLY_PERCENTILES_SQL),
        (distributions.spike_outliers, sql.SPIKE_OUTLIERS_SQL),
        (distributions.clipped_baselines, sql.CLIPPED_BASELINES_SQL),
    ],
    ids=["percentiles", "spikes", "baselines"],
)
def test_report_matches_sql_when_groups_exceed_task_row_limit(
    spark, awkward_snapshot, report, statement
):
    result_df = report(read_stored_readings(spark, awkward_snapshot), group_rows=100)
    assert_matches_sql(result_df, statement, awkward_snapshot)


def test_trends_match_pairwise_sql_for_tied_flat_and_spiky_series(spark, tmp_path):
    rng = np.random.default_rng(0)
    series_generators = [
        lambda days: rng.integers(0, 3, len(days)),
        lambda days: 0 * days + 5,
        lambda days: 0.1 * days,
        lambda days: days // 3 + rng.integers(0, 2, len(days)),
        lambda days: rng.lognormal(2, 1, len(days))
        + 1e12 * (rng.random(len(days)) < 0.1),
    ]
    rows = []
    for site in range(100):
        days = rng.choice(60, rng.integers(6, 40), replace=False)
        for day, value in zip(
            days.tolist(),
            series_generators[site % len(series_generators)](days),
            strict=True,
        ):
            rows.append(
                reading(START + timedelta(day), (0.0, site), pm25_ugm3=float(value))
            )
    snapshot_dir = write_snapshot(tmp_path, {"warehouse_readings": rows})
    assert_matches_sql(
        queries.site_trends(spark, snapshot_dir), sql.SITE_TRENDS_SQL, snapshot_dir
    )


def test_rolling_mean_is_unaffected_by_extreme_value_outside_window():
    pm25_by_hour = {0: 1e300, 23: 1.0, 24: 3.0}
    rows = [
        reading(START + timedelta(hours=h), pm25_ugm3=value)
        for h, value in pm25_by_hour.items()
    ]
    means = collect_sorted_values(
        rolling_means(make_df("warehouse_readings", rows)), "pm25_24h"
    )
    assert means == [2.0, 5e299, 1e300]


def test_detects_stuck_values_across_days_and_outages():
    rows = [
        reading(START + timedelta(hours=17 * n * n), co_ugm3=4.0) for n in range(13)
    ]
    rows[6]["co_ugm3"] = None
    assert collect_sorted_values(
        stuck_values(make_df("warehouse_readings", rows)), "n_readings"
    ) == [6, 6]


def test_regional_outage_requires_majority_of_sites_missing():
    missing_site_hours = {(site, hour) for site in range(3) for hour in (2, 3)} | {
        (3, 3),
        (0, 5),
        (1, 5),
    }
    rows = [
        reading(START + timedelta(hours=hour), (50.1, 30 + site / 10))
        for site in range(4)
        for hour in range(7)
        if (site, hour) not in missing_site_hours
    ]
    outages = collect_sorted_values(
        network.regional_outages(make_df("warehouse_readings", rows))
    )
    assert outages == [(50, 30, START.replace(hour=2), START.replace(hour=3), 4, 7)]


def test_detects_unit_change_as_drift():
    rows = [
        reading(
            START + timedelta(day), (50.0, site), co_ugm3=(200 + 10 * site) / divisor
        )
        for day, divisor in enumerate([1, 1, 1000])
        for site in range(10)
    ]
    drift_df = network.daily_value_drift(make_df("warehouse_readings", rows))
    assert [
        distance
        for _, distance in collect_sorted_values(drift_df, "local_date", "distance")
    ] == [0, 1]


def test_approx_quantiles_are_within_rank_error_tolerance(spark, any_snapshot):
    statement = f"""
        SELECT pollutant, period, list(v ORDER BY v) AS sorted
        FROM (SELECT *, unnest(['all', strftime(ts_local, '%Y-%m')]) AS period
              FROM ({sql.VALID_UNPIVOTED_ROWS}))
        GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(
        queries.approx_pollutant_quantiles(spark, any_snapshot).collect()
    )
    for row, exact in zip(
        estimates, run_sql(statement, any_snapshot).to_pylist(), strict=True
    ):
        n = len(exact["sorted"])
        assert row[:3] == (exact["pollutant"], exact["period"], n)
        for name, probability in QUANTILES.items():
            assert (
                np.searchsorted(exact["sorted"], row[name], "left")
                <= (probability + 0.002) * n + 1
            )
            assert (
                np.searchsorted(exact["sorted"], row[name], "right")
                >= (probability - 0.002) * n - 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, any_snapshot):
    statement = f"""
        SELECT period, count(*), count(DISTINCT (lat, lon)), count(DISTINCT (lat, lon, dt))
        FROM (SELECT *, unnest(['all', strftime(batch_day, '%Y-%m'), batch_day::VARCHAR]) AS period
              FROM ({FLAT_READINGS_SQL}))
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND dt IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(audits.approx_distinct_counts(spark, any_snapshot).collect())
    for row, exact in zip(
        estimates, run_sql(statement, any_snapshot).to_pylist(), strict=True
    ):
        expected = tuple(exact.values())
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_merges_sketches_from_separate_runs(spark, tmp_path):
    sketches = DistinctCountSketches(spark, str(tmp_path))
    for day in (SUMMER_DAY, WINTER_DAY, WINTER_DAY):
        sketches.summarise(make_df("raw_documents", [document(day)]))
    assert collect_sorted_values(sketches.by_period())[-1] == ("all", 48, 1, 48)


def test_finds_heavy_hitters_when_site_cardinality_exceeds_sketch_capacity(spark):
    site_expr = "CASE WHEN id % 3 = 0 THEN -0D WHEN id % 30 = 1 THEN 1e-7 WHEN id % 150 = 2 THEN 2"
    df = spark.range(300_000, numPartitions=6).selectExpr(
        f"DATE '{SUMMER_DAY}' AS batch_day",
        f"{site_expr} ELSE id END AS lat",
        "0D AS lon",
    )
    actual = collect_sorted_values(heavy_sites(df), "lat", "n_rows", "approx_rows")
    assert [row[:2] for row in actual] == [(0.0, 300_000), (1e-7, 300_000)]
    assert [row[2] for row in actual] == pytest.approx([100_000, 10_000], abs=3000)


def test_snapshot_heavy_hitters_match_exact_counts_within_tolerance(
    spark, any_snapshot
):
    statement = """
        SELECT batch_day, lat + 0 AS lat, lon, count(*) AS n,
               CAST(sum(n) OVER (PARTITION BY batch_day) AS BIGINT) AS total
        FROM processed_readings WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3"""
    estimates = {
        repr(row[:3]): row
        for row in audits.approx_heavy_sites(spark, any_snapshot).collect()
    }
    for exact in run_sql(statement, any_snapshot).to_pylist():
        row, share = (
            estimates.pop(repr(tuple(exact.values())[:3]), None),
            exact["n"] / exact["total"],
        )
        assert share >= 0.01 if row else share < 0.02
        if row:
            assert row[3:] == (
                exact["total"],
                pytest.approx(exact["n"], abs=row.n_rows / 100),
            )
    assert not estimates
