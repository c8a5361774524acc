"""Test grid searches against brute force on dense clusters, chains, poles and the antimeridian."""

import random

import pytest
from pyspark.sql import functions as F

from hazeline.reports.timelines import fill_hourly_series
from hazeline.sources.snapshot import read_stored_readings
from hazeline.spatial import queries, sql
from hazeline.spatial.nearest import with_search_radius
from hazeline.spatial.neighbourhood import neighbour_check
from hazeline.spatial.stand_ins import fill_from_neighbours, nearest_sites
from tests.awkward import write_snapshot
from tests.builders import make_df, reading, collect_sorted_values
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    rng = random.Random(1)

    def make_cluster(
        lat: float, lon: float, spread_deg: float, count: int
    ) -> list[tuple]:
        offsets = [
            [rng.uniform(-spread_deg, spread_deg) for _ in range(2)]
            for _ in range(count)
        ]
        return [(lat + dlat, (lon + dlon + 180) % 360 - 180) for dlat, dlon in offsets]

    points = (
        make_cluster(50, 30, 0.05, 200)
        + make_cluster(0, 180, 0.01, 40)
        + make_cluster(0, 0, 80, 20)
    )
    points += make_cluster(10, 10, 0.0002, 60) + make_cluster(10.0048, 10, 0.0002, 60)
    points += make_cluster(9.995, 10, 0.0002, 60) + [
        (89.997, lon) for lon in range(-180, 180, 70)
    ]
    locations = [
        {"location_id": n, "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    readings = [
        reading(day, site, pm25_ugm3=rng.uniform(0, 50))
        for site in points
        for day in rng.sample(["2025-10-30", "2025-10-31", "2025-11-01"], 2)
    ]
    tables = {"locations": locations, "warehouse_readings": readings}
    return write_snapshot(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.match_sites_to_locations, sql.SITE_MATCHES_SQL),
        (queries.merge_nearby_locations, sql.LOCATION_GROUPS_SQL),
        (queries.nearest_sites, sql.NEAREST_SITES_SQL),
    ],
    ids=["matches", "groups", "nearest"],
)
def test_search_matches_brute_force(spark, crowded, many_tasks, query, statement):
    assert_matches_sql(query(spark, crowded), statement, crowded)


def test_search_radius_stays_bounded_for_small_partitions(many_tasks):
    # 0.01 degrees of latitude is 1.112 km. Each task gets one or two sites.
    sites_df = make_df(
        "lat DOUBLE, lon DOUBLE", [(50 + n / 100, 30.0) for n in range(10)]
    )
    radii = collect_sorted_values(with_search_radius(sites_df, 3), "radius")
    assert radii == pytest.approx([2.224] * 8 + [3.336] * 2, abs=1e-3)


def test_neighbour_check_matches_sql_when_dense_cells_are_split_into_blocks(
    spark, crowded
):
    result_df = neighbour_check(read_stored_readings(spark, crowded), block_sites=50)
    assert_matches_sql(result_df, sql.NEIGHBOUR_CHECK_SQL, crowded)


def test_neighbour_imputation_beats_linear_interpolation_on_holdout_days(
    spark, snapshot
):
    readings_df = read_stored_readings(spark, snapshot)
    train_df = readings_df.filter("pmod(hash(lat, lon, date(ts_local)), 10) > 0")
    join_keys = ["lat", "lon", "hour_start"]
    actual_df = fill_hourly_series(readings_df, 0).select(
        *join_keys, F.col("pm25").alias("actual")
    )
    interpolated_df = fill_hourly_series(train_df, 1000).select(
        *join_keys, F.col("pm25").alias("line")
    )
    imputed_df = (
        fill_from_neighbours(train_df)
        .join(actual_df, join_keys)
        .join(interpolated_df, join_keys)
    )
    mae = imputed_df.selectExpr(
        "avg(abs(pm25 - actual))", "avg(abs(line - actual))"
    ).first()
    assert mae[0] < mae[1]


def test_nearest_sites_compares_only_overlapping_hours():
    observations = [(30.0, 1, 1.0), (30.0, 2, 2.0), (30.1, 2, 5.0), (30.1, 3, 9.0)]
    rows = [
        reading(f"2025-09-05 0{h}:00", (50.0, lon), pm25_ugm3=pm)
        for lon, h, pm in observations
    ]
    result_df = nearest_sites(make_df("warehouse_readings", rows))
    assert (
        collect_sorted_values(result_df, "n_shared_hours", "mean_abs_difference")
        == [(1, 3.0)] * 2
    )
