import pytest
from pyspark.sql import functions as F

from hazeline.llm import frames
from hazeline.operators.skew import GROUP_ROWS
from tests.llm.samples import EDGE_CASE_ROWS, documents, to_multiset


def get_distinct_keys(docs_df):
    return docs_df.select(frames.row_key().alias("key")).distinct()


@pytest.mark.parametrize("broadcast_bytes", [frames.KEY_BROADCAST_BYTES, 0])
def test_rows_are_matched_by_both_id_and_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "KEY_BROADCAST_BYTES", broadcast_bytes)
    key_rows = [(9001, None), (9004, "the same row comes twice"), (9005, "one id")]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    keys_df = get_distinct_keys(documents(spark, key_rows))
    for join_type, keep_matches in ("left_semi", True), ("left_anti", False):
        filtered_df = frames.filter_by_row_keys(docs_df, keys_df, join_type).select(
            "row.*"
        )
        assert filtered_df.columns == docs_df.columns
        expected = [row for row in EDGE_CASE_ROWS if (row in key_rows) == keep_matches]
        assert to_multiset(
            filtered_df.select("doc_id", "text").collect()
        ) == to_multiset(expected)


def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(frames, "KEY_BROADCAST_BYTES", 0)
    n_rows = 5 * GROUP_ROWS
    docs_df = spark.range(0, n_rows, 1, 16).selectExpr(
        f"id DIV {n_rows} AS doc_id", "'same' AS text"
    )
    matched_df = frames.filter_by_row_keys(
        docs_df, get_distinct_keys(docs_df), "left_semi"
    )
    partition_sizes = [
        n for _, n in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert len(partition_sizes) > 1
