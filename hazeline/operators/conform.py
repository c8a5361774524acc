"""Conform rows from runs with differing schemas to the keyed table's schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hazeline.functions.casts import tolerant_cast
from hazeline.functions.clock import format_day, format_time, parse_time
from hazeline.schema import READING_SCHEMA, RUN_SCHEMA, TEXT_READING_SCHEMA


def conform_to_schema(
    rows: DataFrame,
    schema: StructType = READING_SCHEMA,
    keep: Sequence[str] = tuple(RUN_SCHEMA.names),
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns, matched by name and safely cast.

    Missing columns and values that cannot be cast become null; unknown columns are dropped.
    """
    return rows.select(*keep, *_conformed_columns(rows, schema))


def _conformed_columns(rows: DataFrame, schema: StructType) -> list[Column]:
    source_fields = {field.name.lower(): field for field in rows.schema}

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(target.name)
        if source is None:
            return F.lit(None).cast(target.dataType)
        return tolerant_cast(F.col(source.name), source.dataType, target.dataType)

    return [conform_column(field).alias(field.name) for field in schema]


def union_conformed(
    runs: Iterable[DataFrame],
    schema: StructType = READING_SCHEMA,
    include_raw: bool = False,
) -> DataFrame:
    """Union runs whose columns, column order and types differ into one DataFrame.

    With ``include_raw``, each row also keeps its source values in the ``delivered`` column.
    """
    keep = [*RUN_SCHEMA.names, "delivered"] if include_raw else RUN_SCHEMA.names
    runs = map(with_delivered, runs) if include_raw else runs
    return reduce(
        DataFrame.unionByName, [conform_to_schema(run, schema, keep) for run in runs]
    )


def with_delivered(rows: DataFrame) -> DataFrame:
    """Add a ``delivered`` struct of the raw reading values as strings, unless it already exists."""
    if "delivered" in rows.columns and isinstance(
        rows.schema["delivered"].dataType, StructType
    ):
        return rows
    return rows.withColumn(
        "delivered", F.struct(*_conformed_columns(rows, TEXT_READING_SCHEMA))
    )


def reading_time() -> Column:
    """Return ``ts_local``, falling back to the parsed ``ts_local_str`` when it is null."""
    return F.coalesce("ts_local", parse_time(F.col("ts_local_str")))


def repair_times(rows: DataFrame) -> DataFrame:
    """Fill each null time column from the others; inconsistent values are left unchanged."""
    timestamp = F.col("ts_local")
    return rows.withColumn("ts_local", reading_time()).withColumns(
        {
            "ts_local_str": F.coalesce("ts_local_str", format_time(timestamp)),
            "day_local": F.coalesce("day_local", format_day(timestamp)),
        }
    )


def prepare_for_load(runs: DataFrame) -> DataFrame:
    """Prepare processed runs for loading by conforming the schema and repairing time columns."""
    return repair_times(conform_to_schema(runs))
