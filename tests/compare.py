"""Compare a Spark result with the result of a reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame

from hazeline.sources.snapshot import TABLES


def run_sql(sql: str, snapshot: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(snapshot) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, snapshot))


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    assert_same_table(left_df.toArrow(), right_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual_sorted = _sort_table(actual)
    expected_sorted = _sort_table(expected)
    for name in actual_sorted.column_names:
        first_mismatch = np.flatnonzero(
            ~_compare_values(actual_sorted[name], expected_sorted[name])
        )[:1]
        rows = [
            table.take(first_mismatch).to_pylist()
            for table in (actual_sorted, expected_sorted)
        ]
        assert not first_mismatch.size, f"{name} differs: {rows[0]} != {rows[1]}"


def _sort_table(table: pa.Table) -> pa.Table:
    def to_sort_key(column: pa.ChunkedArray):
        if not pa.types.is_floating(column.type):
            return column
        return pa.array(
            column.to_numpy().round(7) + 0.0, mask=column.is_null().to_numpy()
        )

    keys = pa.table(
        [to_sort_key(column) for column in table.columns], table.column_names
    )
    return table.take(
        compute.sort_indices(keys, [(n, "ascending") for n in keys.column_names])
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        a, b = actual.to_numpy(), expected.to_numpy()
        equal = np.isclose(a, b, 1e-8, 0, equal_nan=True) | np.isclose(a, b, 0, 1e-9)
    else:
        equal = compute.equal(actual, expected).fill_null(True).to_numpy()
    return equal & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
