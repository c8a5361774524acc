"""The raw layer: API responses as JSON Lines, partitioned by batch day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

from hazeline.functions.clock import to_utc_ntz
from hazeline.functions.json_text import (
    is_json_object,
    replace_line_breaks,
    append_json_field,
)
from hazeline.lineage import create_local_dataframe
from hazeline.operators.documents import parse_documents
from hazeline.schema import DOCUMENT_SCHEMA, struct_of
from hazeline.sources.files import BINARY_FILE_SCHEMA, Folder, glob_any_of, file_stream

# The only field added to a document at ingestion. Holds the landing time and request coordinates.
_METADATA_FIELD = "_landing"
_METADATA_SCHEMA = struct_of(landed_at=StringType(), lat=DoubleType(), lon=DoubleType())
_LANDED_DOCUMENT_SCHEMA = struct_of(
    DOCUMENT_SCHEMA, **{_METADATA_FIELD: _METADATA_SCHEMA}
)
_DAY_GLOB = "{batch_day=,}????-??-??"
_LINE_SCHEMA = struct_of(
    batch_day=DateType(),
    value=StringType(),
    file=StringType(),
    modified_at=TimestampNTZType(),
)


class RawLayer:
    """Writes ``batch_day=2025-09-05/`` partitions and also reads plain ``2025-09-05/`` directories.

    ``whole_files`` reads each file as one document, for pretty-printed responses.
    ``non_finite`` parses NaN and Infinity, as serialized by ``write_documents``, as numbers.
    ``compressed`` enables Snappy in ``write_documents``; reads decompress transparently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_files: bool = False,
        non_finite: bool = False,
        compressed: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.non_finite = non_finite
        self._document_codec = "snappy" if compressed else None
        self._text_options = {"wholetext": whole_files, "recursiveFileLookup": True}

    def write_text(
        self,
        df: DataFrame,
        text: Column,
        append: bool = False,
        codec: str | None = None,
    ) -> None:
        """Write one unvalidated document per row, overwriting or appending to its ``batch_day``."""
        line = F.coalesce(replace_line_breaks(text), F.lit(""))
        lines = df.hint("rebalance", "batch_day").select(
            "batch_day", line.alias("value")
        )
        writer = lines.write.partitionBy("batch_day").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("append" if append else "overwrite").text(self.folder.path, codec)

    def land(self, responses: DataFrame) -> None:
        """Overwrite day partitions with well-formed response bodies, preserving all fields."""
        metadata = F.struct(
            F.col("fetched_at").cast("string").alias("landed_at"), "lat", "lon"
        )
        self.write_text(
            responses,
            append_json_field(F.col("body"), _METADATA_FIELD, F.to_json(metadata)),
        )

    def write_documents(self, documents: DataFrame, append: bool = False) -> None:
        """Write typed documents that have the schema returned by ``read``."""
        metadata = F.struct(F.col("landed_at").cast("string").alias("landed_at")).alias(
            _METADATA_FIELD
        )
        text = F.to_json(F.struct(*DOCUMENT_SCHEMA.names, metadata))
        self.write_text(documents, text, append, self._document_codec)

    def days(self, candidate_days: Collection[date]) -> list[date]:
        """Return the candidate days that have a directory, in sorted order."""
        return sorted(self._folders(candidate_days))

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the days' documents with the declared schema. Malformed JSON fails the job."""
        return self._documents(self._lines(days))

    def sample(self, days: Collection[date], fraction: float) -> DataFrame:
        """Sample approximately ``fraction`` of the days' documents, parsing only the sample."""
        return self._documents(self._lines(days).sample(fraction, seed=0))

    def read_stream(self, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """Stream documents from new files. Corrections must use a new file name."""
        reader = file_stream(self.spark, max_bytes_per_trigger).options(
            **self._text_options
        )
        return self._documents(
            _with_file_metadata(reader.format("text").load(self.folder / _DAY_GLOB))
        )

    def arrivals(self, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """Stream the ``batch_day`` of each new file without opening it."""
        reader = file_stream(self.spark, max_bytes_per_trigger).option(
            "recursiveFileLookup", True
        )
        files = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(self.folder / _DAY_GLOB)
        )
        return files.select(_batch_day_from_path(F.col("path")))

    def landed_requests(self, days: Collection[date]) -> DataFrame:
        """Return the requested coordinates and ``n_readings`` for each landed response."""
        partial_schema = struct_of(
            list=ArrayType(StringType()), **{_METADATA_FIELD: _METADATA_SCHEMA}
        )
        parsed = self._lines(days).select(
            "batch_day", F.from_json("value", partial_schema).alias("doc")
        )
        n_readings = F.coalesce(F.array_size("doc.list"), F.lit(0)).cast("long")
        coordinates = [f"doc.{_METADATA_FIELD}.lat", f"doc.{_METADATA_FIELD}.lon"]
        return parsed.select("batch_day", *coordinates, n_readings.alias("n_readings"))

    def readiness(self, days: Collection[date]) -> DataFrame:
        """Return total and corrupt document counts and a ``ready`` flag for each expected day."""
        is_corrupt = ~is_json_object(F.col("value"), self.non_finite)
        corrupt_flags = self._lines(days).select(
            "batch_day", is_corrupt.alias("corrupt")
        )
        expected_days = create_local_dataframe(
            self.spark, zip(days), struct_of(batch_day=DateType())
        )
        counts = (
            corrupt_flags.unionByName(expected_days, allowMissingColumns=True)
            .groupBy("batch_day")
            .agg(
                F.count("corrupt").alias("n_documents"),
                F.count_if("corrupt").alias("n_corrupt"),
            )
        )
        return counts.withColumn("ready", F.expr("n_documents > 0 AND n_corrupt = 0"))

    def _folders(self, days: Collection[date]) -> dict[date, str]:
        """Map each day to its directory.

        A refetched day's ``batch_day=`` partition overrides its plain directory, which sorts first.
        """
        dir_names = (
            self.folder.find("{batch_day=,}" + glob_any_of(days)) if days else []
        )
        return {
            date.fromisoformat(name[-10:]): self.folder / name
            for name in sorted(dir_names)
        }

    def _lines(self, days: Collection[date]) -> DataFrame:
        folders = list(self._folders(days).values())
        if not folders:
            return create_local_dataframe(self.spark, [], _LINE_SCHEMA)
        return _with_file_metadata(self.spark.read.text(folders, **self._text_options))

    def _documents(self, lines: DataFrame) -> DataFrame:
        parsed = parse_documents(
            lines, "value", _LANDED_DOCUMENT_SCHEMA, self.non_finite
        )
        error_message = F.concat(F.lit("malformed JSON document in "), "file")
        landed_at = F.col(f"{_METADATA_FIELD}.landed_at").try_cast("timestamp_ntz")
        document = F.struct(
            F.coalesce(landed_at, "modified_at").alias("landed_at"),
            *DOCUMENT_SCHEMA.names,
        )
        # Raise inside a generator so that a later filter or projection cannot prune the check.
        validated = F.when(F.col("corrupt"), F.raise_error(error_message)).otherwise(
            document
        )
        return parsed.select("batch_day", F.inline(F.array(validated)))


def _batch_day_from_path(file_path: Column) -> Column:
    dir_name = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
    return F.right(dir_name, F.lit(10)).cast("date").alias("batch_day")


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    return lines.select(
        _batch_day_from_path(file_path),
        "value",
        file_path.alias("file"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("modified_at"),
    )
