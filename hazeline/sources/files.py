"""File listing and marker file utilities for any file system accessible to the session."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampType
from pyspark.sql.streaming import DataStreamReader
from pyspark.util import inheritable_thread_target

from hazeline.schema import struct_of

# Schema of Spark's binaryFile source, which opens a file only if its content is selected.
BINARY_FILE_SCHEMA = struct_of(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)

_CONCURRENT_CALLS = 8

# 1/16 of Spark's defaults, because readings expand to about 16x their on-disk size in a sort.
_SMALL_SCAN_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 256 * 1024,
}


def glob_any_of(values: Iterable[object]) -> str:
    """Build a glob pattern that matches any of the values."""
    return "{" + ",".join(map(str, values)) + "}"


def file_stream(
    spark: SparkSession, max_bytes_per_trigger: int | None
) -> DataStreamReader:
    """Create a streaming file reader that also picks up files with an old modification time.

    By default Spark skips files over a week older than the newest one, such as restored files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool, for small, independent, I/O-bound jobs."""
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink input partitions so tasks can sort ZSTD Parquet without spilling.

    Settings already within the limit are left unchanged, so overlapping uses restore the originals.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as stack:
        for conf_key, limit in _SMALL_SCAN_BYTES.items():
            if parse_bytes(original_value := spark.conf.get(conf_key)) > limit:
                stack.callback(spark.conf.set, conf_key, original_value)
                spark.conf.set(conf_key, limit)
        yield


class Folder:
    """A directory on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            self._configuration
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this directory."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = self._file_system.globStatus(
            self._hadoop_path(f"{escaped_path}/{pattern}")
        )
        if not statuses:
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string, since each Py4J call costs far more than the listing.
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in listing.split("\n")]

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, raising an error if it already exists."""
        stream = self._file_system.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def parquet_schema(self, name: str) -> str | None:
        """Return a Parquet file's schema as a string, or None if its footer is unreadable."""
        jvm = self.spark._jvm
        input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        file = input_file_cls.fromPath(
            self._hadoop_path(self / name), self._configuration
        )
        # Open the file first so that access errors are raised rather than treated as corruption.
        file.newStream().close()
        try:
            reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                file
            )
        except Py4JJavaError:
            return None
        with closing(reader):
            return reader.getFileMetaData().getSchema().toString()


class ManagedFolder(Folder):
    """A new, uniquely named directory. This library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._file_system.delete(self._hadoop_path(self.path), True)
