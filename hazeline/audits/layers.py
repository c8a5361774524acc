"""Audits of data loss between layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hazeline.functions.casts import tolerant_cast
from hazeline.operators.cleaning import local_readings
from hazeline.operators.conform import reading_time
from hazeline.operators.constraints import all_not_null
from hazeline.operators.series import with_local_date
from hazeline.schema import KEY, LOCAL_ZONE, MEASURES, READING_SCHEMA, RUN_SCHEMA


def cast_failures(runs: DataFrame) -> DataFrame:
    """Count the strings that ``tolerant_cast`` converts to null, per run and typed column.

    Values that cast successfully share one group per column; only failures are grouped by value.
    """

    def check_cast(name: str) -> Column:
        raw_value = F.col(name)
        is_failure = tolerant_cast(
            raw_value, StringType(), READING_SCHEMA[name].dataType
        ).isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            raw_value.isNull().alias("absent"),
            F.when(is_failure, raw_value).alias("failure"),
        )

    checks_df = runs.select(
        *RUN_SCHEMA.names, F.inline(F.array(*map(check_cast, (*KEY, *MEASURES))))
    )
    counts_df = checks_df.groupBy(*checks_df.columns).agg(F.count("*").alias("n"))
    n = F.col("n")
    is_null = F.col("absent")
    is_failure = F.col("failure").isNotNull()
    return counts_df.groupBy(*RUN_SCHEMA.names, "column_name").agg(
        F.sum(F.when(is_null, n).otherwise(0)).alias("n_null"),
        F.sum(F.when(is_null | is_failure, 0).otherwise(n)).alias("n_cast"),
        F.sum(F.when(is_failure, n).otherwise(0)).alias("n_failed"),
        F.min(F.when(is_failure, F.struct(-n, "failure")))["failure"].alias(
            "top_failure"
        ),
    )


def reconcile_layers(
    documents: DataFrame, runs: DataFrame, stored: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count each layer's keys and those missing from the next layer, per local date.

    A single aggregation over the union of all three layers' keys avoids two outer joins.
    """
    layers = {
        "raw": local_readings(documents, zone),
        "processed": runs.withColumn("ts_local", reading_time()),
        "stored": stored,
    }
    flagged_dfs = [
        df.select(*KEY, *[F.lit(name == layer).alias(name) for name in layers])
        for layer, df in layers.items()
    ]
    keys_df = (
        reduce(DataFrame.unionByName, flagged_dfs)
        .filter(all_not_null(*KEY))
        .groupBy(*KEY)
        .agg(*[F.bool_or(name).alias(name) for name in layers])
    )
    in_raw, in_processed, in_stored = map(F.col, layers)
    return (
        with_local_date(keys_df)
        .groupBy("local_date")
        .agg(
            *[F.count_if(name).alias(f"n_{name}") for name in layers],
            F.count_if(in_raw & ~in_processed).alias("n_not_processed"),
            F.count_if(in_processed & ~in_stored).alias("n_not_stored"),
            F.count_if(in_stored & ~in_raw & ~in_processed).alias("n_stored_only"),
        )
    )
