"""Colocate each output file's rows in a single shuffle, with partitions small enough to sort."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from hazeline.lineage import create_local_dataframe
from hazeline.schema import struct_of

# Large groups are split into shards of about this many rows, each enough for one output file.
ROWS_PER_SHARD = 400_000

# Takes a sampling fraction and returns approximately that fraction of the rows.
Sampler = Callable[[float], DataFrame]

# Sizes are estimated from a sample with about this many rows per full shard.
_SAMPLED_ROWS = 400

# Fraction of a shard above which a few groups or subgroups together would overload a task.
_LARGE_GROUP_THRESHOLD = 0.25

_SHARD_ASSIGNMENT_SCHEMA = struct_of(
    _group=LongType(), _first=IntegerType(), _shares=IntegerType()
)


def repartition_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    reduce_hot_keys: Callable[[DataFrame], DataFrame],
    colocate_by: Sequence[str] = (),
    sampler: Sampler | None = None,
    share_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Shuffle each group into few partitions and each of its keys into one, with ID ``_share``.

    Large groups are split into shards. Rows that match on the ``colocate_by`` key columns stay in
    one shard for better compression, unless that subgroup is too large. A hot key that would fill
    a shard by itself goes through ``reduce_hot_keys`` first. All sizes are estimated from a sample,
    which affects only row placement; pass ``sampler`` if a sample can be taken more cheaply than
    by computing every row.
    """
    hashes = {"_group": group_cols, "_bundle": colocate_by or key, "_key": key}
    hashes = {name: F.xxhash64(*columns) for name, columns in hashes.items()}
    fraction = min(1.0, _SAMPLED_ROWS / share_rows)
    sample_df = sampler(fraction) if sampler else df.sample(fraction, seed=0)
    size_in_shards = (F.count("*") / fraction / share_rows).alias("_size")
    sizes = sample_df.withColumns(hashes).rollup(*hashes).agg(size_in_shards)

    total_size = 0.0
    large_groups = {}
    large_subgroups = set()
    hot_keys = set()
    for group_hash, subgroup_hash, key_hash, size in sizes.filter(
        F.col("_size") > _LARGE_GROUP_THRESHOLD
    ).collect():
        if group_hash is None:
            total_size = size
        elif subgroup_hash is None:
            large_groups[group_hash] = size
        elif key_hash is None:
            large_subgroups.add(subgroup_hash)
        elif size > 1:
            hot_keys.add(key_hash)

    if hot_keys:
        is_hot = hashes["_key"].isin(hot_keys)
        df = df.filter(~is_hot).unionByName(reduce_hot_keys(df.filter(is_hot)))
    shard_hash = F.when(
        hashes["_bundle"].isin(large_subgroups), hashes["_key"]
    ).otherwise(hashes["_bundle"])
    hashed_df = df.withColumn("_group", hashes["_group"])
    return _assign_shards(
        hashed_df, large_groups, total_size - sum(large_groups.values()), shard_hash
    )


def _assign_shards(
    df: DataFrame,
    large_groups: Mapping[int, float],
    other_size: float,
    shard_hash: Column,
) -> DataFrame:
    """Give each large-group shard its own partition; hash other groups into half-full shared ones.

    Sizes are measured in shards. The partition count scales with the row count, regardless of the
    session's shuffle partition setting.
    """
    spark = df.sparkSession
    n_shared_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(2 * other_size)
    )
    shard_counts = [math.ceil(size) for size in large_groups.values()]
    *offsets, n_partitions = accumulate(shard_counts, initial=n_shared_partitions)
    shard_id = F.pmod("_group", F.lit(n_shared_partitions))
    if large_groups:
        assignments = create_local_dataframe(
            spark,
            zip(large_groups, offsets, shard_counts, strict=True),
            _SHARD_ASSIGNMENT_SCHEMA,
        )
        df = df.join(F.broadcast(assignments), "_group", "left")
        shard_id = F.coalesce(F.col("_first") + F.pmod(shard_hash, "_shares"), shard_id)
    sharded_df = df.withColumn("_share", shard_id.cast("int")).drop(
        *_SHARD_ASSIGNMENT_SCHEMA.names
    )
    return sharded_df.repartitionById(n_partitions, "_share")
