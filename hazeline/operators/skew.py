"""Joins and group splitting for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hazeline.lineage import checkpoint

# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of rows in a group processed by a single task.
GROUP_ROWS = 200_000

# Target rows per key and salt bucket on the salted side of a many-to-many join.
BLOCK_ROWS = 1000

# Maximum number of salted keys, so that their list can be broadcast. Above this limit, the bucket
# size grows until the other keys each fit in one bucket, which holds at most 1/100,000 of the rows.
MAX_CUT_KEYS = 100_000

# Maximum Bloom filter size in 64-bit words, which keeps it small enough to broadcast.
BLOOM_FILTER_WORDS = 1 << 19


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Join rows to a lookup table with one row per key, using an inner, left, semi or anti join.

    The lookup is checkpointed and broadcast if its estimated size is small enough. Otherwise both
    sides are shuffled, and hot keys are salted with a hash of the ``spread_by`` column.
    """
    lookup = checkpoint(lookup)
    row_bytes = _estimate_size_bytes(F.struct(*lookup.columns), lookup.schema)
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(on), how)
    salted_df, replicated_df = _add_salt(
        rows, lookup, on, F.hash(spread_by), group_rows
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_block"], how).drop(
        "_block"
    )


def bloom_filter_join(
    rows: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Left join using a Bloom filter, for when most rows have no match. Join key types must match.

    Each key in ``small_df`` sets one bit of the filter, and only the rows whose bit is set are
    shuffled. Both sides are read twice, so they should be materialized.
    """
    bit_index = F.pmod(F.xxhash64(*on), F.lit(64 * filter_words))
    word = F.shiftright(bit_index, 6).alias("_word")
    bit = (bit_index % 64).cast("int").alias("_bit")
    bloom_filter = (
        small_df.select(word, bit)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) _bits"))
    )
    probed_df = rows.select("*", word, bit).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr("getbit(_bits, _bit) <=> 1")
    joined_df = (
        probed_df.filter(might_match)
        .select(*rows.columns)
        .join(small_df, list(on), "left")
    )
    return joined_df.unionByName(
        probed_df.filter(~might_match).select(*rows.columns), allowMissingColumns=True
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a salted inner or left join where both sides may have many distinct rows per key."""
    salted_df, replicated_df = _add_salt(
        right, left, on, F.hash(*right.columns), block_rows
    )
    return replicated_df.join(salted_df.hint("merge"), [*on, "_block"], how).drop(
        "_block"
    )


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], spread_by: str, group_rows: int = GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups (``None`` if there are none)."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    skewed_keys = checkpoint(group_sizes.filter(F.col("n") > group_rows).select(*keys))
    if skewed_keys.isEmpty():
        return rows, None
    return (
        join_lookup(rows, skewed_keys, keys, spread_by, "left_anti"),
        join_lookup(rows, skewed_keys, keys, spread_by, "left_semi"),
    )


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would coalesce into too few tasks.

    The columns are hashed explicitly; otherwise Spark would optimize the repartition away after
    a ``groupBy`` on the same columns.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), F.xxhash64(*columns)
    )


def _add_salt(
    to_salt: DataFrame,
    to_replicate: DataFrame,
    on: Sequence[str],
    row_hash: Column,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``to_salt`` row a salt in ``_block`` and copy ``to_replicate`` rows for each salt.

    The number of salt buckets scales with a key's row count, so unskewed keys are not replicated.
    """
    key_counts = to_salt.groupBy(*on).agg(F.count("*").alias("_rows"))
    skewed_keys = checkpoint(key_counts.filter(F.col("_rows") > block_rows))
    n_keys, n_rows = skewed_keys.agg(F.count("*"), F.sum("_rows")).first()
    if n_keys > MAX_CUT_KEYS:
        block_rows = n_rows / MAX_CUT_KEYS
    required_buckets = F.ceil(F.col("_rows") / block_rows).alias("_blocks")
    bucket_counts = skewed_keys.select(*on, required_buckets).filter("_blocks > 1")
    n_buckets = F.coalesce("_blocks", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(F.broadcast(bucket_counts), list(on), "left")
        return joined_df.withColumn("_block", salt).drop("_blocks")

    return (
        with_salt(to_salt, F.pmod(row_hash, n_buckets)),
        with_salt(to_replicate, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a number, string, numeric array or struct of these."""
    size = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            size,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        return size + 8 * F.coalesce(F.array_size(value), F.lit(0))
    return size
