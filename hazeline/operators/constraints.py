"""Constraints on the keyed table, validated before a write because Parquet does not enforce them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import format_day, format_time
from hazeline.operators.conform import conform_to_schema, repair_times, with_delivered
from hazeline.schema import KEY, RUN_SCHEMA, TEXT_WIDTHS

_MISSING_RULES = {"no_time": "ts_local", "no_lat": "lat", "no_lon": "lon"}
WIDTH_RULES = {
    "day_too_long": "day_local",
    "time_too_long": "ts_local_str",
    "category_too_long": "aqi_category",
}


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _width_violations() -> dict[str, Column]:
    return {
        rule: F.length(name) > TEXT_WIDTHS[name] for rule, name in WIDTH_RULES.items()
    }


def rejection_reason() -> Column:
    """Return the first rule that a prepared row violates, or null if the row is valid."""
    rules = {
        rule: F.isnull(name) for rule, name in _MISSING_RULES.items()
    } | _width_violations()
    return F.coalesce(*[F.when(violated, rule) for rule, violated in rules.items()])


def filter_valid_rows(prepared_df: DataFrame) -> DataFrame:
    """Return the rows that pass validation."""
    return prepared_df.filter(rejection_reason().isNull())


def get_rejected_rows(prepared_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its rejection ``reason``."""
    return prepared_df.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def get_rejected_source_rows(runs: DataFrame) -> DataFrame:
    """Return rejected rows of unprepared runs as raw strings, since casts null out bad values."""
    prepared_df = repair_times(
        conform_to_schema(with_delivered(runs), keep=[*RUN_SCHEMA.names, "delivered"])
    )
    return get_rejected_rows(prepared_df).select(
        *RUN_SCHEMA.names, "delivered.*", "reason"
    )


def count_violations(runs: DataFrame) -> DataFrame:
    """Count violations per batch day and rule after time repair; a row may violate several rules."""
    timestamp = F.col("ts_local")
    row_rules = {
        **_width_violations(),
        "wrong_day": F.col("day_local") != format_day(timestamp),
        "wrong_time": F.col("ts_local_str") != format_time(timestamp),
    }
    per_key = (
        repair_times(runs)
        .groupBy("batch_day", *KEY)
        .agg(
            F.count("*").alias("n"),
            *[F.count_if(violated).alias(rule) for rule, violated in row_rules.items()],
        )
    )
    has_key = all_not_null(*KEY)
    per_day = per_key.groupBy("batch_day").agg(
        F.sum(F.when(has_key, 0).otherwise(F.col("n"))).alias("null_key"),
        F.sum(F.when(has_key, F.col("n") - 1).otherwise(0)).alias("repeated_key"),
        *[F.sum(rule).alias(rule) for rule in row_rules],
    )
    return per_day.unpivot("batch_day", None, "rule_name", "n_rows")
