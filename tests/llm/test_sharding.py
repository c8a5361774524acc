import numpy as np
import pytest
from pyarrow import parquet

from hazeline.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_ROWS, documents, to_multiset

ROWS = (
    [(n, f"text {n % 7}") for n in range(90)]
    + EDGE_CASE_ROWS
    + [(None, None), (99, "long " * 10**5)]
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, seed=7)
    row_numbers = np.arange(size)
    positions = permutation.position(row_numbers)
    assert sorted(positions) == list(row_numbers)
    assert list(permutation.number(positions)) == list(row_numbers)


def test_permutation_is_uncorrelated_with_input_and_across_seeds():
    row_numbers = np.arange(10_000)
    positions_a, positions_b = (
        Permutation(10**12, seed).position(row_numbers) for seed in (1, 2)
    )
    assert (
        abs(np.corrcoef([row_numbers, positions_a, positions_b]) - np.eye(3)).max()
        < 0.05
    )
    with pytest.raises(ValueError):
        Permutation(5).position(np.array([5]))


def test_shard_assignment_follows_permutation_regardless_of_input_order(spark):
    docs_df = documents(spark, ROWS)
    sharded_rows = assign_shards(
        docs_df.withColumn("shard", docs_df.text), 8, seed=3
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in sharded_rows) == to_multiset(
        ROWS
    )
    positions = [row.slot * 8 + row.shard for row in sharded_rows]
    assert sorted(positions) == list(range(len(ROWS)))
    assert (
        list(
            Permutation(len(ROWS), 3).position([row.row_number for row in sharded_rows])
        )
        == positions
    )
    resharded_df = assign_shards(documents(spark, ROWS[::-1]).repartition(5), 8, seed=3)
    assert to_multiset(resharded_df.collect()) == to_multiset(sharded_rows)


def test_assign_shards_handles_many_duplicates_and_empty_input(spark):
    sharded_df = assign_shards(spark.range(150_000).selectExpr("id < 5 AS rare"), 2)
    totals_df = sharded_df.selectExpr(
        "count(DISTINCT shard, slot)", "max(slot)", "count_if(rare)"
    )
    assert tuple(totals_df.first()) == (150_000, 74_999, 5)
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 3)
    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in parquet.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(ROWS[shard::3])))
        written_rows += [(row["doc_id"], row["text"]) for row in rows]
    assert to_multiset(written_rows) == to_multiset(ROWS)
