"""Table maintenance: compaction, recleaning, revision history and the daily summary."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.operators.calendar import reading_dates
from hazeline.operators.changes import drop_superseded, revision_history
from hazeline.operators.cleaning import reclean
from hazeline.operators.conform import reading_time
from hazeline.operators.constraints import all_not_null
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.operators.series import SITE_DAY, daily_aggregates, with_local_date
from hazeline.schema import KEY, RUN_SCHEMA, SITE
from hazeline.sources.processed import ProcessedLayer
from hazeline.sources.table import ParquetTable, save_by_month
from hazeline.sources.warehouse import Warehouse, filter_by_dates


def compact_days(days: Collection[date], processed_layer: ProcessedLayer) -> None:
    """Compact each day's run files, removing superseded rows that a load would drop anyway."""
    processed_layer.rewrite_days(days, drop_superseded)


def reclean_table(target: Warehouse) -> DataFrame:
    """Reapply the cleaning rules to the stored rows and return the keys of those that changed.

    Only days with a changed row are rewritten. A row with an incorrect ``day_local`` moves to the
    partition for its actual date.
    """
    target.ensure()
    cleaned = reclean(target.table.read()).filter("changed")
    changed_keys = checkpoint(
        cleaned.select(*KEY, "day_local", *target.table.partition_by)
    )
    target.amend(reclean, changed_keys)
    return changed_keys.select(*KEY)


def save_revision_history(runs: DataFrame, path: str) -> DataFrame:
    """Write every version of every reading as a table, and return it."""
    return save_by_month(revision_history(runs), path, "ts_local")


class DailySummary:
    """A table of aggregates per site and date, refreshed incrementally from corrections."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "lat DOUBLE, lon DOUBLE, local_date DATE, n_readings BIGINT, max_aqi INT,"
            " mean_pm25 DOUBLE, refreshed BOOLEAN, week_start DATE"
        )
        self.table = ParquetTable(
            spark, path, schema, ["week_start"], ["local_date", *SITE]
        )

    def build(self, readings: DataFrame) -> None:
        """Aggregate all readings and overwrite the summary table."""
        daily_stats = (
            with_local_date(readings).groupBy(*SITE_DAY).agg(*daily_aggregates())
        )
        self.table.overwrite(_filed(daily_stats, refreshed=False))

    def refresh(self, readings: DataFrame, corrections: DataFrame) -> None:
        """Recompute the site-days affected by corrections and upsert them into the summary.

        ``readings`` is the keyed table, before or after these corrections were merged into it.
        Only its rows on the corrected dates are used.
        """
        input_cols = [*KEY, "aqi", "pm25_ugm3"]
        timestamped = corrections.withColumn("ts_local", reading_time())
        incoming = timestamped.filter(all_not_null(*KEY)).select(
            *input_cols, *RUN_SCHEMA.names
        )
        affected_site_days = with_local_date(incoming).select(*SITE_DAY).distinct()
        candidates = with_local_date(
            filter_by_dates(readings, reading_dates(incoming)).select(*input_cols)
        )
        existing = candidates.join(affected_site_days, list(SITE_DAY), "left_semi")
        latest = first_per_key(
            existing.unionByName(with_local_date(incoming), allowMissingColumns=True),
            KEY,
            precedence_order(RUN_SCHEMA.names, ["aqi", "pm25_ugm3"]),
        )
        updates = checkpoint(
            _filed(latest.groupBy(*SITE_DAY).agg(*daily_aggregates()), refreshed=True)
        )
        self.table.upsert(updates, SITE_DAY)

    def read(self) -> DataFrame:
        """Return the summary, in which ``refreshed`` flags the rows affected by corrections."""
        return self.table.read().drop("week_start")


def _filed(daily_stats: DataFrame, refreshed: bool) -> DataFrame:
    week_start = F.trunc("local_date", "week")
    return daily_stats.withColumns(
        {"refreshed": F.lit(refreshed), "week_start": week_start}
    )
