"""Shuffle rows deterministically into shards whose row counts differ by at most one.

Rows are numbered from 0 to n - 1, then permuted with a keyed Feistel network. Position p maps to
slot ``p // shards`` of shard ``p % shards``, so row numbers and positions can be converted in
either direction without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.llm.words import lengths_to_offsets, mix64

# Number of hash buckets used for row numbering. Only the bucket sizes are collected and
# broadcast. This value affects row order, so changing it changes every shuffle result.
_BUCKETS = 1 << 14

# Duplicate rows are numbered in runs of at most this size, spread across buckets to limit skew.
_RUN_ROWS = 1 << 16

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``.

    The Feistel network permutes a domain rounded up to a power of four. Cycle walking reapplies it
    until the result is in range, which always terminates and averages fewer than four iterations.
    """

    size: int
    seed: int = 0

    def position(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their permuted positions."""
        return self._walk(row_numbers, self._keys())

    def number(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, with slots contiguous from 0.

    The result depends only on row values and the seed, not on input order or partitioning. Nulls
    and empty or long texts get no special handling, each duplicate row gets its own position, and
    empty input returns no rows. Existing columns with these three names are replaced. All columns
    are compared and shuffled, so pass only keys and digests; map columns are not supported. Use
    ``write_shards`` for full rows with any schema.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = _number_rows(df.drop("row_number", "shard", "slot"))
    permutation = Permutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position(row_numbers.to_numpy()))

    return numbered.withColumn("position", permute("row_number")).select(
        "row.*",
        "row_number",
        (F.col("position") % shards).cast("int").alias("shard"),
        F.expr(f"position DIV {shards:d}").alias("slot"),
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write full rows as Parquet to a new directory, partitioned by shard.

    Row numbering runs on digests only. Multiple tasks can write each shard, and sorting a shard's
    files by name gives slot order.
    """
    row = F.struct("*")
    keyed = df.drop("shard", "slot").select(
        F.unhex(F.sha2(F.to_json(row, {"timeZone": "UTC"}), 256)).alias("digest"),
        row.alias("row"),
    )
    assignments = assign_shards(keyed.select("digest"), shards, seed)
    sharded = assignments.join(keyed.dropDuplicates(["digest"]), "digest")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def _number_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Number rows in order of hash bucket, then value.

    Return a DataFrame of ``row`` structs with their ``row_number``, and the total row count.
    """
    row_counts = df.select(F.struct("*").alias("row")).groupBy("row").count()
    run_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_RUN_ROWS))
    runs = checkpoint(
        row_counts.withColumn("copy", F.explode(run_starts)).select(
            "row",
            "copy",
            F.least(F.col("count") - F.col("copy"), F.lit(_RUN_ROWS)).alias("length"),
            F.pmod(F.xxhash64("row", "copy"), F.lit(_BUCKETS)).alias("bucket"),
        )
    )
    sizes = (
        runs.groupBy("bucket")
        .agg(F.sum("length").alias("size"))
        .toArrow()
        .sort_by("bucket")
    )
    offsets = lengths_to_offsets(sizes["size"].to_numpy())
    bucket_starts = df.sparkSession.createDataFrame(
        pa.table({"bucket": sizes["bucket"].to_numpy(), "start": offsets[:-1]})
    )

    window = Window.partitionBy("bucket").orderBy("row", "copy")
    end = F.col("start") + F.sum("length").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    run_ranges = runs.join(F.broadcast(bucket_starts), "bucket").withColumn("end", end)
    row_numbers = F.explode(
        F.sequence(F.col("end") - F.col("length"), F.col("end") - 1)
    )
    return run_ranges.select("row", row_numbers.alias("row_number")), int(offsets[-1])
