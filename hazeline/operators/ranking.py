"""Ranks and exact quantiles for keys that may have too many rows to sort in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.operators.skew import GROUP_ROWS, split_skewed_groups

# Maps the number of values to a 1-based rank.
Rank = Callable[[Column], Column]


def running_total(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add each key's cumulative sum of ``amount`` as ``so_far`` and its overall sum as ``total``.

    Rows are range-partitioned, and each partition is offset by the sum of the preceding ones.
    The input partition ID breaks ties, so even exact duplicates are spread across partitions.
    """
    tagged_df = df.withColumn("_slice", F.spark_partition_id())
    ranged_df = tagged_df.repartitionByRange(*key, *order, "_slice")
    partitioned_df = checkpoint(ranged_df.withColumn("_slice", F.spark_partition_id()))
    join_key = F.struct(*key, "_slice").alias("_piece")

    key_window = Window.partitionBy(*key)
    partition_sums = partitioned_df.groupBy(*key, "_slice").agg(
        F.sum(amount).alias("_sum")
    )
    offsets = partition_sums.select(
        join_key,
        (F.sum("_sum").over(key_window.orderBy("_slice")) - F.col("_sum")).alias(
            "_start"
        ),
        F.sum("_sum").over(key_window).alias("total"),
    )
    partition_window = Window.partitionBy(*key, "_slice").orderBy(*order)
    local_cumsum = F.sum(amount).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.select(*df.columns, join_key, local_cumsum.alias("_within"))
        .join(offsets, "_piece")
        .select(*df.columns, F.expr("_start + _within AS so_far"), "total")
    )


def rank_within_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    spread_by: str,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key; null key values compare equal.

    To keep only the first rows, use ``top_n_per_key``, which is cheaper.
    """
    keyed_df = df.withColumn("_group", F.struct(*key))
    unskewed_df, skewed_df = split_skewed_groups(
        keyed_df, ["_group"], spread_by, group_rows
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    ranked_df = unskewed_df.select(*df.columns, row_number.cast("long").alias("place"))
    if skewed_df is None:
        return ranked_df
    ranked_skewed_df = running_total(
        skewed_df.select(*df.columns), key, order, F.lit(1)
    )
    return ranked_df.union(ranked_skewed_df.select(*df.columns, "so_far"))


def nearest_rank(percentile: int) -> Rank:
    """Return a function that computes the nearest rank, ``ceil(n * percentile / 100)``."""
    return lambda n: F.ceil(n * percentile / 100)


def count_values(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each distinct ``value`` per key as ``copies``; quantiles need only these counts."""
    return checkpoint(df.groupBy(*key, "value").agg(F.count("*").alias("copies")))


def values_at_ranks(
    value_counts: DataFrame, key: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Compute each key's ``n_values`` and the exact value at each named rank from value counts."""
    cumulative_df = running_total(value_counts, key, ["value"], F.col("copies"))

    def value_at(rank: Rank) -> Column:
        return F.min(F.when(F.col("so_far") >= rank(F.col("total")), F.col("value")))

    return cumulative_df.groupBy(*key).agg(
        F.max("total").alias("n_values"),
        *[value_at(rank).alias(name) for name, rank in ranks.items()],
    )


def medians(value_counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute each key's ``n_values`` and exact ``median`` from value counts."""
    middle_ranks = {"lower": nearest_rank(50), "upper": lambda n: F.floor(n / 2) + 1}
    middle_values = values_at_ranks(value_counts, key, middle_ranks)
    return middle_values.select(
        *key, "n_values", F.expr("lower / 2 + upper / 2 AS median")
    )
