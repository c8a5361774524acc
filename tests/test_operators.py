import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hazeline.operators.cleaning import clean_documents
from hazeline.operators.components import connected_components
from hazeline.operators.conform import prepare_for_load
from hazeline.operators.constraints import get_rejected_rows
from hazeline.operators.dedup import get_latest_per_key, find_new_rows
from hazeline.operators.ranking import count_values, medians, rank_within_key
from hazeline.operators.skew import salted_join, join_lookup
from tests.builders import (
    SUMMER_DAY,
    document,
    make_list_element,
    make_df,
    make_run_row,
    collect_sorted_values,
)
from tests.compare import assert_same_rows


def clean_elements(*elements: dict | None):
    return clean_documents(
        make_df("raw_documents", [document(SUMMER_DAY) | {"list": elements}])
    )


def test_flattens_document_to_reading_with_local_time_and_aqi_category():
    row = clean_elements(
        make_list_element(
            1757019600, 2, co=120.5, no=0, no2=-9999, pm2_5=4.75, pm10=1e9
        )
    ).first()
    time_values = ("2025-09-05", "2025-09-05 00:00:00", datetime(2025, 9, 5))
    concentrations = (120.5, 0.0, None, None, None, 4.75, 1e9, None)
    assert row == (SUMMER_DAY, *time_values, 50.45, 30.52, 2, "Fair", *concentrations)


def test_labels_valid_aqi_levels_and_nulls_out_of_range_values():
    readings_df = clean_elements(
        *[make_list_element(60 * level, level) for level in range(7)]
    )
    valid_levels = list(enumerate(["Good", "Fair", "Moderate", "Poor", "Very Poor"], 1))
    assert (
        collect_sorted_values(readings_df, "aqi", "aqi_category")
        == valid_levels + [(None, None)] * 2
    )


def test_deduplicates_readings_that_differ_only_in_invalid_values():
    readings_df = clean_elements(
        *[make_list_element(0, co=value) for value in (-1, -2, None, 5, 5, 6)]
    )
    assert collect_sorted_values(readings_df, "co_ugm3") == [5, 6, None]


def test_fills_null_time_columns_and_preserves_inconsistent_values():
    ts = "2026-03-08 02:30:00"
    rows = [
        make_run_row(ts, "a", ts_local=None, day_local=None),
        make_run_row(ts, "b", ts_local_str=None, day_local=None),
        make_run_row(ts, "c", ts_local_str="noon", day_local="Sunday"),
    ]
    prepared_df = prepare_for_load(make_df("processed_readings", rows))
    assert (
        collect_sorted_values(prepared_df, "ts_local")
        == [datetime.fromisoformat(ts)] * 3
    )
    expected_strings = [("2026-03-08", ts)] * 2 + [("Sunday", "noon")]
    assert (
        collect_sorted_values(prepared_df, "day_local", "ts_local_str")
        == expected_strings
    )


def test_length_limits_count_characters_and_first_violation_is_reported():
    rows = [
        make_run_row("2025-09-05", aqi_category="\U0001f32b" * 16),
        make_run_row("2025-09-05", aqi_category=" " * 17),
        make_run_row("2025-09-05", aqi_category=" " * 17, lon=None),
    ]
    reasons = collect_sorted_values(
        get_rejected_rows(make_df("processed_readings", rows)), "reason"
    )
    assert reasons == ["category_too_long", "no_lon"]


def test_dedup_keeps_latest_run_and_breaks_ties_by_lowest_values():
    rows = [
        make_run_row("2025-09-05", tag, aqi=aqi)
        for tag, aqi in zip("abbb", (1, None, 4, 3))
    ]
    latest_df = get_latest_per_key(make_df("processed_readings", rows))
    assert collect_sorted_values(latest_df, "run_tag", "aqi") == [("b", 3)]


def test_find_new_rows_uses_null_safe_equality():
    df = make_df("a INT, b INT", [(1, None), (2, None), (2, None)])
    assert collect_sorted_values(
        find_new_rows(df, make_df("b INT, a INT", [(None, 1), (3, 3)]))
    ) == [(2, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, how):
    df = spark.range(300).selectExpr("id", "IF(id < 100, 0, nullif(id % 7, 6)) AS key")
    lookup_df = make_df(
        "key BIGINT, label STRING", [(0, "hot"), (1, None), (9, "unused")]
    )
    salted_df = join_lookup(
        df, lookup_df, ["key"], "id", how, broadcast_bytes=0, group_rows=40
    )
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_on_skewed_key_matches_plain_join(spark, how):
    left_df = spark.range(30).selectExpr("id AS a", "nullif(id % 6, 5) AS key")
    right_df = spark.range(600).selectExpr("id AS b", "IF(id < 590, 0, id % 3) AS key")
    salted_df = salted_join(left_df, right_df, ["key"], how, block_rows=100)
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))


def test_hot_keys_are_ranked_across_tasks(spark, many_tasks):
    key_expr = "CASE WHEN id < 400 THEN 0 WHEN id > 700 THEN id % 40 END AS key"
    df = spark.range(900, numPartitions=5).selectExpr(
        key_expr, "IF(id % 2 = 0, 7, id % 91) AS value"
    )
    ranked_df = rank_within_key(df, ["key"], [F.desc("value")], "value", group_rows=50)
    assert_same_rows(
        ranked_df, rank_within_key(df, ["key"], [F.desc("value")], "value")
    )


def test_medians_of_odd_and_even_counts(many_tasks):
    groups = {"odd": [9, 1, 1], "even": [4, 1, 2, 8], "single": [3], "long": range(101)}
    df = make_df(
        "g STRING, value DOUBLE",
        [(g, v) for g, values in groups.items() for v in values],
    )
    actual = dict(
        collect_sorted_values(medians(count_values(df, ["g"]), ["g"]), "g", "median")
    )
    assert actual == {"odd": 1, "even": 3, "single": 3, "long": 50}


def test_connected_components_of_long_chain_star_and_pair(many_tasks):
    node_ids = random.Random(0).sample(range(-5000, 5000), 702)
    chain = node_ids[:500]
    star = node_ids[500:700]
    pair = node_ids[700:]
    edges = [*zip(chain, chain[1:]), *[(star[0], leaf) for leaf in star], pair]
    labels_df = connected_components(make_df("a BIGINT, b BIGINT", edges))
    components = (
        labels_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in components) == sorted(
        map(sorted, (chain, star, pair))
    )
