"""Change detection for readings, against the stored table and between runs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.conform import reading_time
from hazeline.operators.constraints import all_not_null
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.schema import KEY, MEASURES, NON_KEY_COLUMNS, READING_COLUMNS, SITE


def is_in_days(days: Iterable[date]) -> Column:
    """Check whether ``day_local`` matches one of ``days`` in ISO format; false for null."""
    matches = F.col("day_local").isin([day.isoformat() for day in days])
    return F.col("day_local").isNotNull() & matches


def detect_changes(
    incoming: DataFrame, stored: DataFrame, replaced_days: Iterable[date] = ()
) -> DataFrame:
    """Detect the keys that a load would change. ``incoming`` must have one row per key.

    Returns the incoming columns, ``change_type`` (insert, update or delete) and, for updates,
    the comma-separated ``changed_columns``. A stored row is marked as a delete if it falls in
    ``replaced_days`` and has no matching incoming row.
    """
    existing = stored.select(
        *KEY,
        F.struct(*NON_KEY_COLUMNS).alias("_old"),
        is_in_days(replaced_days).alias("_replaced"),
    )
    joined = incoming.withColumn("_incoming", F.lit(True)).join(
        existing, list(KEY), "full"
    )
    column_diff = F.concat_ws(
        ",",
        *[
            F.expr(f"IF({name} <=> _old.{name}, NULL, '{name}')")
            for name in NON_KEY_COLUMNS
        ],
    )
    change_type = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_incoming"), F.when(F.col("_replaced"), "delete"))
        .when(F.struct(*NON_KEY_COLUMNS) != F.col("_old"), "update")
    )
    changes = joined.withColumn("change_type", change_type).filter(
        "change_type IS NOT NULL"
    )
    changed_columns = F.when(F.col("change_type") == "update", column_diff).alias(
        "changed_columns"
    )
    return changes.select(*incoming.columns, "change_type", changed_columns)


def drop_superseded(runs: DataFrame) -> DataFrame:
    """Deduplicate by key within each batch day, keeping the latest run's row unchanged.

    Rows with an incomplete key never supersede other rows; only their exact duplicates are dropped.
    """
    timestamped = runs.withColumn("_time", reading_time())
    fallback_key = F.when(
        ~all_not_null("_time", *SITE), F.struct("run_tag", *READING_COLUMNS)
    )
    return first_per_key(
        timestamped.withColumn("_identity", fallback_key),
        ["batch_day", "_time", *SITE, "_identity"],
        precedence_order(["run_tag"], READING_COLUMNS),
    ).drop("_time", "_identity")


def revision_history(runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version, valid from ``from_tag`` until ``to_tag``.

    Rows are first deduplicated by key and run, so the size of each window partition is bounded
    by the number of runs.
    """
    keyed = runs.withColumn("ts_local", reading_time()).filter(all_not_null(*KEY))
    deduped = first_per_key(
        keyed.select(*KEY, "run_tag", *MEASURES),
        [*KEY, "run_tag"],
        precedence_order([], MEASURES),
    )
    key_window = Window.partitionBy(*KEY).orderBy("run_tag")
    measures = F.struct(*MEASURES)
    flagged = deduped.withColumn(
        "_same", measures.eqNullSafe(F.lag(measures).over(key_window))
    )
    return flagged.filter("NOT _same").select(
        *KEY,
        F.row_number().over(key_window).alias("version_no"),
        F.col("run_tag").alias("from_tag"),
        F.lead("run_tag").over(key_window).alias("to_tag"),
        *MEASURES,
    )
