"""Test audits, reports and models against hand-calculated results on small synthetic datasets."""

import json
import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from hazeline.audits import layers, raw, responses, runs
from hazeline.models.apportionment import fit_profiles
from hazeline.models.filling import impute_pm25
from hazeline.models.kriging import kriged_map
from hazeline.models.mixtures import pollutant_correlations
from hazeline.operators import skew
from hazeline.operators.conform import conform_to_schema
from hazeline.operators.documents import scan_responses
from hazeline.reports import compliance, distributions, exposure, trends
from hazeline.spatial.travel import travel_lags
from tests.builders import (
    SITE,
    SUMMER_DAY,
    WINTER_DAY,
    document,
    make_df,
    reading,
    make_run_row,
    collect_sorted_values,
    window_start,
)

START = datetime(2025, 9, 5)


def make_series(
    column: str, values: list, hours: int = 1, site: tuple = SITE
) -> list[dict]:
    """Build a time series of readings for one pollutant, spaced `hours` hours apart."""
    timestamps = (START + timedelta(hours=hours * n) for n in range(len(values)))
    return [
        reading(ts, site, **{column: v})
        for ts, v in zip(timestamps, values, strict=True)
    ]


def table(*row_lists: list[dict]):
    return make_df("warehouse_readings", sum(row_lists, []))


def exchanges(*attempts: tuple):
    """Build one day of API responses from (latitude, attempt number, status, body) tuples."""
    window = window_start(SUMMER_DAY), window_start(SUMMER_DAY) + 86399
    rows = [
        (n, a[0], 0.0, *window, a[1], START, *a[2:]) for n, a in enumerate(attempts)
    ]
    return make_df("api_responses", rows)


def test_rerun_with_no_valid_keys_is_reported():
    rows = [make_run_row(f"2025-09-05 0{hour}:00", "a") for hour in (1, 2, 3)]
    rows += [
        make_run_row(f"2025-09-05 0{hour}:00", "b", aqi=hour) for hour in (2, 3, 4)
    ]
    rows += [make_run_row(START, "c", lat=None)] * 2
    assert collect_sorted_values(
        runs.rerun_differences(make_df("processed_readings", rows))
    ) == [
        (SUMMER_DAY, "a", None, 3, 3, 0, 0, 0, 0),
        (SUMMER_DAY, "b", "a", 3, 1, 1, 1, 1, 0),
        (SUMMER_DAY, "c", "b", 0, 0, 3, 0, 0, 2),
    ]


def test_field_census_counts_deeply_nested_fields_and_duplicate_keys():
    nested_json = json.dumps({"a": [[{"b": {"c": [True, None]}}]], "1 x": "{}"})
    duplicate_key_json = '{"a": 1e999, "a": 2, "1 x": "\\":"}'
    attempts = [
        (1.0, 1, 200, body)
        for body in (
            nested_json,
            nested_json,
            duplicate_key_json,
            "{}",
            '{"a": 1} junk',
        )
    ]
    field_counts_df = responses.field_census(
        exchanges(*attempts, (1.0, 1, 500, nested_json))
    )
    assert collect_sorted_values(field_counts_df.drop("batch_day")) == [
        ("1 x", "string", 3, 3),
        ("a", "array", 2, 2),
        ("a", "number", 2, 1),
        ("a[]", "array", 2, 2),
        ("a[][]", "object", 2, 2),
        ("a[][].b", "object", 2, 2),
        ("a[][].b.c", "array", 2, 2),
        ("a[][].b.c[]", "boolean", 2, 2),
        ("a[][].b.c[]", "null", 2, 2),
    ]


def test_string_array_element_is_not_parsed_as_reading():
    body = json.dumps({"list": ['{"dt":5}', {"dt": 6, "note": '"\\'}]})
    assert collect_sorted_values(
        scan_responses(exchanges((1.0, 1, 200, body))), "dt"
    ) == [6, None]


def test_numeric_string_is_rounded_to_integer_without_precision_loss():
    expected = {
        "2.49999999999999999": 2,
        " -2.5 ": -3,
        "25e-1": 3,
        "1e-99": 0,
        "1e99": None,
    }
    df = make_df("text STRING, aqi STRING", [(text, text) for text in expected])
    assert (
        dict(collect_sorted_values(conform_to_schema(df, keep=["text"]), "text", "aqi"))
        == expected
    )


def test_fetch_reliability():
    attempts = [(1.0, 1, 200, "{}"), (2.0, 1, 429, None), (2.0, 2, 200, "{}")]
    attempts += [(3.0, 1, None, None), (3.0, 2, 200, "<html>"), (3.0, 5, 200, "{}")]
    actual = collect_sorted_values(responses.fetch_reliability(exchanges(*attempts)))
    assert actual == [(SUMMER_DAY, 3, 1, 1, 1, 6, 1, 1, 1)]


def test_raw_document_audits():
    on_time = {"landed_at": datetime(2026, 1, 16, 3)}
    raw_df = make_df(
        "raw_documents",
        [
            document(WINTER_DAY, [0, 1, 1, 30], aqi=9) | on_time,
            document(WINTER_DAY, [0], aqi=4) | {"landed_at": datetime(2026, 1, 16, 10)},
        ],
    )
    assert collect_sorted_values(raw.late_landings(raw_df)) == [
        (WINTER_DAY, 2, 1, 7 * 3600, 0, 1)
    ]
    aqi_audit_df = raw.cleaning_audit(raw_df).filter("field_name = 'aqi'")
    assert collect_sorted_values(aqi_audit_df) == [(WINTER_DAY, "aqi", 0, 4, 1, 1, 4.0)]
    assert collect_sorted_values(raw.key_conflicts(raw_df), "ts_local", "cause") == [
        (datetime(2026, 1, 14, 23), "conflict"),
        (datetime(2026, 1, 15), "repeat"),
    ]
    day_offset_counts = collect_sorted_values(
        raw.batch_day_spill(raw_df), "days_off", "n_readings", "n_outside_window"
    )
    assert day_offset_counts == [(-1, 2, 0), (0, 2, 0), (1, 1, 1)]


def test_cross_layer_audits():
    run = {"batch_day": SUMMER_DAY, "run_tag": "a"}
    lat_strings = "1", "n/a", "1,5", "n/a", None
    drifted_df = make_df(
        "drifted_readings", [run | {"lat": text} for text in lat_strings]
    )
    failures_df = layers.cast_failures(drifted_df).filter("column_name = 'lat'")
    assert collect_sorted_values(failures_df) == [
        (SUMMER_DAY, "a", "lat", 1, 1, 3, "n/a")
    ]

    raw_df = make_df("raw_documents", [document(SUMMER_DAY, [1, 2, 3])])
    processed_df = make_df(
        "processed_readings", [make_run_row(f"2025-09-05 0{h}:00") for h in (1, 2)]
    )
    reconciliation_df = layers.reconcile_layers(
        raw_df, processed_df, table(make_series("aqi", [1, 1]))
    )
    assert collect_sorted_values(reconciliation_df) == [(SUMMER_DAY, 3, 2, 2, 1, 1, 1)]


def test_nowcast_weights_earlier_hours_by_concentration_stability():
    result_df = exposure.nowcast_pm25(
        table(make_series("pm25_ugm3", [8.0, 10.0, 40.0]))
    )
    assert collect_sorted_values(result_df, "weight") == [0.5, 0.8]
    assert collect_sorted_values(result_df, "nowcast_pm25") == pytest.approx(
        [16.4 / 1.8, 47 / 1.75]
    )


def test_ozone_rolling_mean_requires_six_of_eight_hours():
    result_df = exposure.ozone_daily_peaks(
        table(make_series("o3_ugm3", [0.0, 6, 6, 6, 6, 6, 12]))
    )
    assert collect_sorted_values(result_df, "n_means", "peak_o3_8h", "complete") == [
        (4, 7.0, False)
    ]


def test_level_shift_reports_first_day_of_new_level():
    result_df = trends.level_shifts(
        table(make_series("pm25_ugm3", [1.0] * 6 + [3.0] * 6, hours=24))
    )
    assert collect_sorted_values(result_df) == [
        (*SITE, SUMMER_DAY + timedelta(6), 6, 6, 1.0, 3.0, 12.0)
    ]


def test_limit_exceedances_report_day_count_and_longest_streak():
    concentrations = [
        level for level in (25.0, 30.0, 24.0, 50.0) for _ in range(24)
    ] + [99.0] * 17
    bands_df = make_df(
        "pollutant_bands", [("pm25_ugm3", 3, 25.0), ("pm25_ugm3", 4, 50.0)]
    )
    result_df = compliance.limit_exceedances(
        table(make_series("pm25_ugm3", concentrations)), bands_df
    )
    assert collect_sorted_values(result_df) == [
        (*SITE, "pm25_ugm3", 25.0, 4, 3, 2, 50.0)
    ]


@pytest.mark.parametrize("spike", [1e18, 1e308])
def test_trend_is_exact_despite_extreme_outlier(spike):
    concentrations = [0.0, 1, 4, 9, 16, 25, spike]
    result_df = trends.site_trends(
        table(make_series("pm25_ugm3", concentrations, hours=24))
    )
    assert collect_sorted_values(result_df) == [(*SITE, 7, 6.0, 21, 0)]


def test_correlation_handles_values_whose_squares_overflow_or_underflow():
    concentrations = [(0.0, 1.0, 3e-200), (1.0, 1.0, 3e-200), (1e200, 4.0, 1e-200)]
    rows = [
        reading(START + timedelta(n), co_ugm3=co, no_ugm3=no, o3_ugm3=o3)
        for n, (co, no, o3) in enumerate(concentrations)
    ]
    result_df = pollutant_correlations(table(rows)).filter("n_pairs = 3")
    assert collect_sorted_values(result_df, "correlation") == pytest.approx([-1, -1, 1])


@pytest.mark.parametrize("group_rows", [1000, 10])
def test_extreme_outlier_is_clipped_from_baseline(group_rows):
    readings_df = table(make_series("co_ugm3", [1.0, 3.0] * 20 + [1e200]))
    result_df = distributions.clipped_baselines(readings_df, group_rows)
    assert collect_sorted_values(result_df) == [(*SITE, "co_ugm3", 41, 1, 40, 2.0, 3.0)]


def test_single_site_kriging_flags_variogram_as_assumed():
    cells_df = kriged_map(table(make_series("pm25_ugm3", [5.0])))
    assert set(collect_sorted_values(cells_df, "variogram_assumed")) == {True}


def test_fit_reports_non_convergence_at_iteration_limit():
    concentrations_df = make_df("a DOUBLE, b DOUBLE", [(1.0, 2.0), (2.0, 4.0)])
    initial_profiles = np.ones((1, 2))
    assert [
        fit_profiles(concentrations_df, initial_profiles, max_iter)[1]
        for max_iter in (1, 10)
    ] == [False, True]


def test_detects_three_hour_plume_lag_across_tile_boundary():
    plume = [2 + math.sin(n * n) for n in range(100)]
    readings_df = table(
        make_series("pm25_ugm3", plume[3:], site=(-0.1, 0.1)),
        make_series("pm25_ugm3", plume, site=(0.9, -0.9)),
        make_series("pm25_ugm3", plume, site=(0.9, 1.3)),
        make_series("pm25_ugm3", [5.0] * 100, site=(0.1, 0.1)),
    )
    assert collect_sorted_values(travel_lags(readings_df)) == [
        (-1, 0, 3, -4, 3, 97, pytest.approx(1))
    ]


def test_salted_join_is_correct_when_hot_key_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUT_KEYS", 3)
    right_df = spark.range(100).selectExpr("IF(id < 60, 0, id % 5) AS key", "id")
    left_df = spark.range(5).toDF("key")
    assert collect_sorted_values(
        skew.salted_join(left_df, right_df, ["key"], block_rows=2), "id"
    ) == [*range(100)]


def test_imputation_with_two_training_rows_matches_ridge_solution():
    # In log space the rows are (0, 1) and (2, 3), and the intercept shrinks to the target mean, 2:
    # 2.1 a + 2 b = 4.2 and 2 a + 4.1 b = 6 give a = 5.22 / 4.61 and b = 4.2 / 4.61.
    training_rows = [
        reading(
            f"2025-09-06 0{x}:00", pm10_ugm3=math.expm1(x), pm25_ugm3=math.expm1(x + 1)
        )
        for x in (0, 2)
    ]
    imputed_df = impute_pm25(
        table(training_rows, [reading("2025-09-07", pm10_ugm3=math.expm1(4))])
    )
    expected = math.expm1((5.22 + 4 * 4.2) / 4.61)
    assert collect_sorted_values(imputed_df, "imputed_pm25") == [
        pytest.approx(expected)
    ]


def test_scale_with_over_1000_bands_is_not_truncated():
    bands_df = make_df(
        "pollutant_bands", [("pm25_ugm3", n, float(n)) for n in range(1, 1101)]
    )
    result_df = compliance.dominant_pollutant(
        table(make_series("pm25_ugm3", [1.5, 1050.5])), bands_df
    )
    assert collect_sorted_values(result_df, "band_aqi") == [1, 1050]
