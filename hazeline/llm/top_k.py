"""Exact inner-product search using branch and bound over columnar vectors.

Queries and candidates are partitioned into blocks, and each pair of blocks is one unit of work.
Within it, scores are accumulated a few dimensions at a time. The remaining dimensions can add at
most the product of the two vectors' residual norms, so any pair that cannot reach its query's k-th
best score is pruned before the next dimensions are processed.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint

# Approximate number of vector components per block.
BLOCK_CELLS = 1 << 20

# Number of steps the dimensions are split into, and the query and candidate chunk sizes.
_STEPS, _QUERY_ROWS, _CANDIDATE_ROWS = 8, 64, 1024

# Switch to sparse scoring once less than this fraction of pairs remains; dense is faster above it.
_SPARSE_DENSITY_THRESHOLD = 1 / 16

# Partial scores are exact in double precision for vectors with a squared norm below this.
_FLOAT_EXACT_LIMIT = 2.0**52

_LONG = np.iinfo(np.int64)


class _ColumnarVectors(NamedTuple):
    """Vectors with one row per dimension; ``rest[s]`` is their residual norm after step ``s``."""

    ids: np.ndarray
    steps: list[np.ndarray]
    rest: np.ndarray
    oversized: bool


def quantise(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. The
    score is the inner product, ranks start at 1, ties go to the smaller id, and a query never
    matches its own id. A query with fewer than ``k`` candidates gets them all, so an empty input
    yields no rows. Rows with a null id, vector or component are dropped, and ids are deduplicated
    by keeping the minimum vector. Shorter vectors are zero-padded. Scores are clamped to int64.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    queries, n_query_blocks = _assign_blocks(queries, block_cells)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, block_cells, n_partitions // n_query_blocks
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str, n_other_blocks: int
    ):
        other_block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_other_blocks - 1))
        )
        replicated = df.withColumnRenamed("block", block_col).withColumn(
            other_block_col, other_block_ids
        )
        return replicated.repartition(n_partitions, "row", "column").groupBy(
            "row", "column"
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k)

    local_top_k = (
        group_by_block_pair(queries, "row", "column", n_candidate_blocks)
        .cogroup(group_by_block_pair(candidates, "column", "row", n_query_blocks))
        .applyInArrow(search, "query_id LONG, vec_id LONG, score LONG")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return local_top_k.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_cells: int, min_blocks: int = 1
) -> tuple[DataFrame, int]:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = checkpoint(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    n_cells = (
        deduplicated.agg(F.count("*") * F.max(F.size("vector") + 1)).first()[0] or 1
    )
    n_blocks = max(math.ceil(n_cells / block_cells), min_blocks)
    return (
        deduplicated.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    lengths = [
        pc.list_value_length(block["vector"]).to_numpy()
        for block in (query_block, candidate_block)
    ]
    n_dims = max(block_lengths.max(initial=1) for block_lengths in lengths)
    query_matrix = _to_matrix(query_block, n_dims)
    candidate_matrix = _to_matrix(candidate_block, n_dims)
    dim_order = np.argsort(-np.square(query_matrix, dtype=float).sum(axis=0))
    chunks = list(
        _to_columnar_chunks(
            candidate_block, candidate_matrix[:, dim_order], _CANDIDATE_ROWS
        )
    )

    results = [np.empty((3, 0), np.int64)]
    for queries in _to_columnar_chunks(
        query_block, query_matrix[:, dim_order], _QUERY_ROWS
    ):
        best = results[0]
        thresholds = np.full(len(queries.ids), -np.inf)
        for candidates in chunks:
            rows, columns, scores = _prune_and_score(queries, candidates, thresholds, k)
            best = np.hstack([best, [rows, candidates.ids[columns], scores]])
            best = best[:, np.lexsort([best[1], ~best[2], best[0]])]
            ranks = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            thresholds[best[0, ranks == k - 1]] = best[2, ranks == k - 1]
            best = best[:, ranks < k]
        results.append(np.stack([queries.ids[best[0]], best[1], best[2]]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _prune_and_score(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and exact scores of pairs that may reach their query's threshold."""
    active = queries.ids[:, None] != candidates.ids
    steps = zip(
        queries.steps, candidates.steps, queries.rest, candidates.rest, strict=True
    )
    if queries.oversized or candidates.oversized:
        exact_scores = sum(
            _to_python_ints(q).T @ _to_python_ints(c) for q, c, _, _ in steps
        )
        return *np.nonzero(active), np.clip(
            exact_scores[active], _LONG.min, _LONG.max
        ).astype(np.int64)

    partial_scores = np.zeros(active.shape)
    has_unset_threshold = np.isinf(thresholds).any()
    for query_slice, candidate_slice, query_residual, candidate_residual in steps:
        partial_scores += query_slice.T @ candidate_slice
        residual_bound = np.outer(query_residual, candidate_residual)
        if has_unset_threshold and len(candidates.ids) >= k:
            lower_bounds = np.where(active, partial_scores - residual_bound, -np.inf)
            thresholds = np.maximum(thresholds, np.partition(lower_bounds, -k)[:, -k])
        active &= partial_scores + residual_bound >= thresholds[:, None]
        if np.count_nonzero(active) < _SPARSE_DENSITY_THRESHOLD * active.size:
            break

    (rows, columns), partial_scores = np.nonzero(active), partial_scores[active]
    for query_slice, candidate_slice, query_residual, candidate_residual in steps:
        partial_scores += np.einsum(
            "dp,dp->p", query_slice[:, rows], candidate_slice[:, columns]
        )
        keep = (
            partial_scores + query_residual[rows] * candidate_residual[columns]
            >= thresholds[rows]
        )
        rows = rows[keep]
        columns = columns[keep]
        partial_scores = partial_scores[keep]
    return rows, columns, partial_scores.astype(np.int64)


def _to_matrix(vectors: pa.Table, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        vectors["vector"]
    ).to_numpy()
    return matrix


def _to_columnar_chunks(
    vectors: pa.Table, matrix: np.ndarray, chunk_rows: int
) -> Iterator[_ColumnarVectors]:
    """Yield chunks of vectors by descending norm, which raises the pruning thresholds soonest."""
    ids = vectors["vec_id"].to_numpy()
    squared_norms = np.square(matrix, dtype=float).sum(axis=1)
    norm_order = np.argsort(-squared_norms)
    for oversized in (True, False):
        indices = norm_order[
            (squared_norms[norm_order] >= _FLOAT_EXACT_LIMIT) == oversized
        ]
        for start in range(0, len(indices), chunk_rows):
            rows = indices[start : start + chunk_rows]
            columns = matrix[rows].T.astype(np.int64 if oversized else float, order="C")
            steps = np.array_split(columns, _STEPS)
            cumsum_sq = np.cumsum(
                [np.square(step, dtype=float).sum(axis=0) for step in steps], axis=0
            )
            # The margin stops square-root rounding from underestimating the residual norm.
            yield _ColumnarVectors(
                ids[rows],
                steps,
                np.sqrt(cumsum_sq[-1] - cumsum_sq) * (1 + 1e-12),
                oversized,
            )


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int64).astype(object)
