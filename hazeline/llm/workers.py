"""Limit the memory that Python workers retain between tasks.

Spark reuses its workers, and their allocators retain the peak memory of any task they have run.
Idle workers would otherwise withhold that memory from the executor for the rest of the job.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Approximate size of the Arrow batches sent to workers. A larger row is not split.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless the user has configured one.

    By default a batch of texts takes up to 64 MB, and each task holds several copies of it
    off-heap. The setting is not restored, since it is only read when a DataFrame is evaluated.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory from Arrow's default and system memory pools."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_cleanup(task: Task) -> Task:
    """Wrap a ``mapInArrow`` function to release unused memory before and after it runs."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper
