"""Test models against brute-force results, holdout data and synthetic ground truth."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.models import apportionment, forecast, kriging, queries
from hazeline.schema import KEY, POLLUTANTS, SITE
from hazeline.sources.snapshot import read_stored_readings
from tests.builders import make_df, reading, collect_sorted_values
from tests.compare import assert_same_rows

MODEL_QUERIES = [
    queries.pollutant_components,
    queries.unusual_mixtures,
    queries.forecast_pm25,
    queries.impute_pm25,
    queries.predict_missing_aqi,
    queries.cluster_site_profiles,
    queries.source_apportionment,
    queries.kriged_map,
]


def load_valid_readings(snapshot: str) -> pd.DataFrame:
    readings_pdf = pd.read_parquet(f"{snapshot}/warehouse_readings.parquet")
    concentrations = readings_pdf[list(POLLUTANTS)]
    valid_pdf = concentrations.where(
        (concentrations >= 0) & np.isfinite(concentrations)
    )
    return readings_pdf.assign(
        **valid_pdf, aqi=readings_pdf.aqi.where(readings_pdf.aqi.between(1, 5))
    )


def load_log_concentrations(snapshot: str) -> pd.DataFrame:
    return np.log1p(
        load_valid_readings(snapshot).set_index(list(KEY))[list(POLLUTANTS)].dropna()
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_principal_components_match_leading_eigenvectors(spark, any_snapshot):
    log_concentrations = load_log_concentrations(any_snapshot)
    eigenvalues, eigenvectors = np.linalg.eigh(log_concentrations.corr())
    result_pdf = to_pandas(queries.pollutant_components(spark, any_snapshot)).set_index(
        "pollutant"
    )
    assert len(result_pdf) == 24 and set(result_pdf.n_readings) == {
        len(log_concentrations)
    }
    for component_no, component in result_pdf.groupby("component_no"):
        eigenvector = eigenvectors[:, -component_no] * np.sign(
            max(eigenvectors[:, -component_no], key=abs)
        )
        np.testing.assert_allclose(
            component.loading[list(POLLUTANTS)], eigenvector, atol=1e-9
        )
        np.testing.assert_allclose(
            component.variance_share, eigenvalues[-component_no] / 8
        )


def test_unusual_mixtures_match_brute_force(spark, any_snapshot):
    expected = {}
    for _, site_pdf in load_log_concentrations(any_snapshot).groupby(list(SITE)):
        if len(site_pdf) >= 100:
            centred = (site_pdf - site_pdf.mean()).to_numpy()
            scores = (
                centred @ np.linalg.inv(site_pdf.cov() + 1e-6 * np.eye(8)) * centred
            ).sum(axis=1)
            expected |= {
                (*key, len(site_pdf)): s
                for key, s in zip(site_pdf.index, scores)
                if s > 26.12
            }
    actual = {
        row[:4]: row.score
        for row in queries.unusual_mixtures(spark, any_snapshot).collect()
    }
    assert expected and actual == pytest.approx(expected)


def test_forecast_beats_previous_day_baseline(spark, snapshot):
    readings_pdf = load_valid_readings(snapshot)
    hour = readings_pdf.ts_local.dt.floor("h").rename("hour_start")
    hourly_pdf = (
        readings_pdf.groupby([*SITE, hour]).pm25_ugm3.mean().dropna().reset_index()
    )
    lagged_pdf = hourly_pdf.assign(hour_start=hourly_pdf.hour_start + timedelta(1))
    expected_pdf = hourly_pdf[hourly_pdf.hour_start >= "2025-11-01"].merge(
        lagged_pdf, on=[*SITE, "hour_start"]
    )

    result_pdf = to_pandas(queries.forecast_pm25(spark, snapshot)).sort_values(
        [*SITE, "hour_start"]
    )
    np.testing.assert_allclose(
        result_pdf[["actual_pm25", "previous_pm25"]], expected_pdf.iloc[:, -2:]
    )
    mae = (
        result_pdf[["forecast_pm25", "previous_pm25"]]
        .sub(result_pdf.actual_pm25, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_pm25 < mae.previous_pm25
    assert (result_pdf.forecast_pm25 >= 0).all()


def test_forecast_has_no_future_data_leakage(spark, snapshot):
    readings_df = read_stored_readings(spark, snapshot)
    cutoff = "TIMESTAMP_NTZ '2025-11-02 00:00:00'"
    perturbed_df = readings_df.withColumn(
        "pm25_ugm3", F.expr(f"pm25_ugm3 * IF(ts_local >= {cutoff}, 9, 1)")
    )
    before_df, after_df = (
        forecast.backtest(df, date(2025, 11, 1))
        .where(f"hour_start < {cutoff} + INTERVAL 24 HOURS")
        .drop("actual_pm25")
        for df in (readings_df, perturbed_df)
    )
    assert_same_rows(before_df, after_df)


def test_forecasts_each_hour_of_next_day():
    hours = [datetime(2025, 9, 5) + timedelta(hours=n) for n in range(96)]
    constant_df = make_df(
        "warehouse_readings", [reading(hour, pm25_ugm3=8.0) for hour in hours[:72]]
    )
    actual = collect_sorted_values(
        forecast.forecast_next_day(constant_df), "hour_start", "forecast_pm25"
    )
    assert actual == [(hour, pytest.approx(8)) for hour in hours[72:]]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_imputation_halves_mae_of_mean_baseline(spark, snapshots, size):
    snapshot = str(snapshots / size)
    readings_pdf = load_valid_readings(snapshot)
    result_pdf = to_pandas(queries.impute_pm25(spark, snapshot))
    train_labels = readings_pdf.pm25_ugm3[
        readings_pdf.ts_local.dt.day % 5 != 0
    ].dropna()
    holdout_pdf = result_pdf[result_pdf.row_kind == "holdout"]
    mae = (holdout_pdf.imputed_pm25 - holdout_pdf.actual_pm25).abs().mean()
    assert len(result_pdf) == len(readings_pdf) - len(train_labels)
    assert result_pdf.imputed_pm25.between(0, np.finfo(float).max).all()
    assert mae <= (train_labels.mean() - holdout_pdf.actual_pm25).abs().mean() / 2


def test_aqi_prediction_beats_majority_class_baseline(spark, snapshot):
    readings_pdf = load_valid_readings(snapshot)
    result_pdf = to_pandas(queries.predict_missing_aqi(spark, snapshot))
    train_labels = readings_pdf.aqi[readings_pdf.ts_local.dt.day % 5 != 0].dropna()
    holdout_pdf = result_pdf[result_pdf.row_kind == "holdout"]
    n_misclassified = (holdout_pdf.predicted_aqi != holdout_pdf.actual_aqi).sum()
    assert len(result_pdf) == len(readings_pdf) - len(train_labels)
    assert result_pdf.predicted_aqi.between(1, 5).all()
    assert (
        n_misclassified
        <= 0.6 * (train_labels.mode().min() != holdout_pdf.actual_aqi).sum()
    )


def test_clusters_are_compact_and_assign_sites_to_nearest_centroid(spark, snapshot):
    readings_pdf = load_valid_readings(snapshot)
    hourly_pdf = (
        readings_pdf.groupby([*SITE, readings_pdf.ts_local.dt.hour])
        .pm25_ugm3.mean()
        .unstack()
        .dropna()
    )
    profiles = hourly_pdf.div(hourly_pdf.mean(axis=1), axis=0)
    result_pdf = (
        to_pandas(queries.cluster_site_profiles(spark, snapshot))
        .set_index(list(SITE))
        .sort_index()
    )
    centroids = profiles.groupby(result_pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)

    np.testing.assert_allclose(result_pdf.level_pm25, hourly_pdf.mean(axis=1))
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.cluster_no],
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_no).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def test_apportionment_recovers_synthetic_sources_despite_outlier():
    traffic, heating = np.array(
        [[300, 20, 30, 0, 0, 2, 3, 0], [100, 0, 0, 0, 0, 20, 30, 0]]
    )
    strengths = np.random.default_rng(0).uniform(0.5, 1.5, (24, 2))
    rows = [
        reading(
            datetime(2025, 9, 5, hour),
            (50.0, site),
            **dict(zip(POLLUTANTS, concentrations)),
        )
        for site, source_mix in enumerate([(1, 0), (0, 1), (1, 1)])
        for hour, concentrations in enumerate(
            strengths * source_mix @ [traffic, heating]
        )
    ]
    rows.append(rows[-1] | {"lon": 9.0, "no_ugm3": 5000.0})
    result_pdf = to_pandas(
        apportionment.apportion_sources(make_df("warehouse_readings", rows))
    )
    shares = (
        result_pdf[result_pdf.pollutant == "co_ugm3"].set_index(["lon", "source"]).share
    )
    expected = {
        (0, "traffic"): 1,
        (1, "heating"): 1,
        (2, "traffic"): 0.75,
        (2, "heating"): 0.25,
    }
    assert {key: shares[key] for key in expected} == pytest.approx(expected, abs=0.1)


def test_source_contributions_sum_to_observed_concentrations(spark, snapshot):
    result_pdf = to_pandas(queries.source_apportionment(spark, snapshot))
    totals = result_pdf.groupby(
        [*SITE, "pollutant", "observed_ugm3"]
    ).contribution_ugm3.sum()
    relative_error = (totals / totals.index.get_level_values("observed_ugm3") - 1).abs()
    assert (result_pdf.contribution_ugm3 >= 0).all()
    assert relative_error.median() < 0.1


def test_kriging_beats_mean_baseline_and_intervals_cover_holdout_cells():
    rng = np.random.default_rng(0)
    cells = pd.MultiIndex.from_product(
        [np.arange(24) / 8 + 1 / 16] * 2, names=SITE
    ).to_frame(False)
    log_field = 3 + np.sin(2 * cells.lat) * np.cos(2 * cells.lon)
    cells["actual"] = np.expm1(log_field + rng.normal(0, 0.1, len(cells)))
    train_mask = rng.random(len(cells)) < 0.3
    rows = [
        reading("2025-09-05", row[:2], pm25_ugm3=row[2])
        for row in cells[train_mask].to_numpy()
    ]

    holdout_pdf = cells[~train_mask].merge(
        to_pandas(kriging.kriged_map(make_df("warehouse_readings", rows)))
    )
    mae = (holdout_pdf.pm25 - holdout_pdf.actual).abs().mean()
    assert len(holdout_pdf) == (~train_mask).sum()
    assert mae < (cells.actual[train_mask].mean() - holdout_pdf.actual).abs().mean() / 2
    assert (
        holdout_pdf.actual.between(holdout_pdf.pm25_low, holdout_pdf.pm25_high).mean()
        > 0.85
    )


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_model_returns_no_rows_for_empty_input(spark, empty_snapshot, query):
    assert query(spark, empty_snapshot).collect() == []


@pytest.mark.parametrize("query", MODEL_QUERIES[2:], ids=lambda query: query.__name__)
def test_model_returns_finite_estimates_for_edge_case_rows(
    spark, awkward_snapshot, query
):
    rows = query(spark, awkward_snapshot).drop(*SITE).collect()
    numeric_values = [
        value for row in rows for value in row if isinstance(value, (int, float))
    ]
    assert (
        numeric_values
        and np.isfinite(numeric_values).all()
        and min(numeric_values) >= 0
    )
