"""Materialise intermediate results in shared storage so they survive executor loss."""

import itertools
import re
import tempfile
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.sources.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation on reuse or in iterative algorithms."""
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Scratch(ManagedFolder):
    """A per-job scratch directory in shared storage, removed on context manager exit."""

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        super().__init__(spark, get_checkpoint_dir(spark), f"hazeline-{label}")
        self._numbers = itertools.count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back so later passes can prune columns."""
        path = self / f"step-{next(self._numbers)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()
