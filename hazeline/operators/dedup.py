"""Deduplicate by key, using a total order so that reruns and retries are deterministic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.shares import ROWS_PER_SHARD, Sampler, repartition_by_group
from hazeline.schema import KEY, NON_KEY_COLUMNS


def precedence_order(
    desc_cols: Sequence[str], asc_cols: Sequence[str] = ()
) -> list[Column]:
    """Order by ``desc_cols`` descending, then ``asc_cols`` ascending, with nulls last."""
    return [*map(F.desc_nulls_last, desc_cols), *map(F.asc_nulls_last, asc_cols)]


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1.

    Spark applies the limit before the shuffle too, so a hot key sends at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, with all its columns."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def first_per_key_colocated(
    rows: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    order: Sequence[Column | str],
    share_rows: int = ROWS_PER_SHARD,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key, colocating rows by ``group_cols`` in the same shuffle.

    The key must functionally determine ``group_cols``.
    """
    deduplicate = partial(first_per_key, key=key, order=order)
    sharded_df = repartition_by_group(
        rows, group_cols, key, deduplicate, together, share_rows=share_rows
    )
    return first_per_key(
        sharded_df, [*dict.fromkeys([*group_cols, *key]), "_share"], order
    ).drop("_share")


def distinct_colocated(
    rows: DataFrame,
    group_cols: Sequence[str],
    together: Sequence[str],
    sampler: Sampler,
) -> DataFrame:
    """Return the distinct rows, colocating them by ``group_cols`` in the same shuffle."""
    sharded_df = repartition_by_group(
        rows, group_cols, rows.columns, lambda df: df.distinct(), together, sampler
    )
    return sharded_df.distinct().drop("_share")


def latest_first_order() -> list[Column]:
    """Order by latest batch day, then latest run, breaking ties by the lowest non-key values."""
    return precedence_order(["batch_day", "run_tag"], NON_KEY_COLUMNS)


def get_latest_per_key(runs: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Return the latest row for each key, which is the one a load stores."""
    return first_per_key(runs, key, latest_first_order())


def find_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``existing_df``, using null-safe equality.

    ``subtract`` would send all duplicates of a row to one task; ``groupBy`` pre-aggregates them.
    """
    combined_df = rows.withColumn("_seen", F.lit(False)).unionByName(
        existing_df.select(*rows.columns, F.lit(True).alias("_seen"))
    )
    distinct_df = combined_df.groupBy(*rows.columns).agg(
        F.bool_or("_seen").alias("_seen")
    )
    return distinct_df.filter("NOT _seen").drop("_seen")
