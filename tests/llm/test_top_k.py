import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm.top_k import _search_blocks, quantise, top_k
from tests.llm.samples import make_df, to_multiset

VECTOR_SCHEMA = "vec_id LONG, vector ARRAY<LONG>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    def clamped_dot(a: list, b: list) -> int:
        return max(
            min(sum(x * y for x, y in zip(a, b, strict=False)), 2**63 - 1), -(2**63)
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries.items()
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-clamped_dot(query, v), i)
                for i, v in candidates.items()
                if i != query_id
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    ("spread", "dimensions"), [(1, 3), (2, 20), (200, 64), (10**7, 16)]
)
def test_pruned_search_matches_brute_force(spread, dimensions):
    matrix = np.random.default_rng(spread).integers(
        -spread, spread + 1, (2500, dimensions)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 2500, 37)}
    tables = [
        pa.table({"vec_id": list(v), "vector": list(v.values())})
        for v in (queries, vectors)
    ]
    actual = zip(*_search_blocks(*tables, k=5).to_pydict().values(), strict=True)
    assert to_multiset(actual) == to_multiset(
        (q, c, s) for q, _, c, s in brute_force_top_k(queries, vectors, 5)
    )


def test_blockwise_search_matches_brute_force_with_edge_case_vectors(spark):
    rng = random.Random(3)
    valid_vectors = {
        n: [rng.randint(-3, 3) for _ in range(10)] for n in range(-20, 100)
    }
    valid_vectors |= {
        100: [],
        101: [5],
        102: [0] * 10,
        103: [2**62] * 3,
        110: [-(2**40), 1],
    }
    edge_cases = [
        (None, [9] * 10),
        (200, None),
        (210, [9, None]),
        (0, valid_vectors[0]),
        (101, [6]),
    ]
    vectors_df = make_df(spark, [*valid_vectors.items(), *edge_cases], VECTOR_SCHEMA)
    result_df = top_k(
        vectors_df.filter(F.col("vec_id") % 10 == 0), vectors_df, k=4, block_cells=100
    )
    queries = {
        vec_id: vector for vec_id, vector in valid_vectors.items() if vec_id % 10 == 0
    }
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(queries, valid_vectors, 4)
    )


def test_few_or_no_candidates(spark):
    pair_df = make_df(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert to_multiset(top_k(pair_df, pair_df, k=5).collect()) == to_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_k(pair_df, empty_df, k=5).collect()
        == top_k(empty_df, pair_df, k=5).collect()
        == []
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [], None, [None, 1.0], [math.nan], [1.0, -math.inf]]
    vectors_df = make_df(
        spark, enumerate(rows), "n INT, embedding ARRAY<FLOAT>"
    ).orderBy("n")
    actual = [
        row[0] for row in vectors_df.select(quantise(F.col("embedding"))).collect()
    ]
    assert actual == [[128, -1], [], None, None, None, None]
