"""Shared Spark helpers for corpus operators: input columns, row keys and intermediate storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.lineage import Scratch
from hazeline.operators.skew import join_lookup

# Key lookups have very narrow rows, so their hash tables take several times the measured data size.
KEY_BROADCAST_BYTES = 4 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that tolerates null or duplicate IDs."""
    doc_id = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", doc_id, "text"), 256), 1, 32))


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against distinct row keys, returning ``key`` and the full ``row`` struct.

    Duplicate rows differ only by source partition, so the partition ID is used to salt hot keys.
    """
    keyed_df = docs.select(
        row_key().alias("key"),
        F.struct("*").alias("row"),
        F.spark_partition_id().alias("origin"),
    )
    filtered_df = join_lookup(
        keyed_df, keys_df.select("key"), ["key"], "origin", how, KEY_BROADCAST_BYTES
    )
    return filtered_df.drop("origin")


class Workspace(Scratch):
    """Shared storage for intermediate results that cleans up shuffle files after each write."""

    def keep(self, rows: DataFrame) -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP)
        self.spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().keep(rows)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
