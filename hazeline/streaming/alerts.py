"""Alerts for sustained poor air quality, extended and merged as readings arrive."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.clock import HOUR, local_date
from hazeline.operators.documents import get_keyed_readings
from hazeline.schema import POOR_LEVELS, SITE
from hazeline.sources.raw import RawLayer
from hazeline.sources.table import SITE_BUCKETS, ParquetTable, SiteBuckets
from hazeline.streaming.control import StreamSettings

# Poor readings at most this far apart form a session, which becomes an alert once it is long enough.
MAX_GAP_SECONDS = HOUR
MIN_ALERT_SECONDS = 2 * HOUR

_INSTANT_SCHEMA = (
    "lat DOUBLE, lon DOUBLE, dt BIGINT, aqi INT, utc_date DATE, site_bucket INT"
)
_ALERT_SCHEMA = (
    "lat DOUBLE, lon DOUBLE, first_dt BIGINT, last_dt BIGINT, n_instants BIGINT, peak_aqi INT,"
    " end_date DATE, site_bucket INT"
)


class PoorAirAlerts:
    """Stores poor readings by date and alerts by end date, both also partitioned by site bucket."""

    def __init__(
        self, spark: SparkSession, path: str, site_buckets: int = SITE_BUCKETS
    ):
        self._instants = ParquetTable(
            spark, f"{path}/instants", _INSTANT_SCHEMA, ["utc_date", "site_bucket"]
        )
        self._alerts = ParquetTable(
            spark, f"{path}/alerts", _ALERT_SCHEMA, ["end_date", "site_bucket"]
        )
        self._buckets = SiteBuckets(self._instants.folder, site_buckets)

    def follow(self, raw: RawLayer, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the stream."""
        readings = get_keyed_readings(raw.read_stream(settings.max_bytes_per_trigger))
        poor_readings = readings.filter(F.col("aqi").isin(*POOR_LEVELS)).select(
            *SITE, "dt", F.col("aqi").cast("int"), _utc_date("dt").alias("utc_date")
        )
        bucketed = poor_readings.filter("utc_date IS NOT NULL").select(
            "*", self._buckets.column()
        )
        return settings.start(bucketed, self._apply)

    def read(self) -> DataFrame:
        """Return one row per alert."""
        return self._alerts.read().drop("end_date", "site_bucket")

    def _apply(self, poor_readings: DataFrame, _: int) -> None:
        """Recompute alerts within a day of a new reading in its bucket; others cannot have changed.

        A session that extends beyond that range was already an alert, so the stored alerts
        determine which date partitions of readings must be read.
        """
        merged_partitions = self._instants.merge(
            poor_readings, _get_max_aqi_per_instant
        )
        if not merged_partitions:
            return
        self._alerts.recover()

        nearby_partitions = {
            (str(date.fromisoformat(day) + timedelta(offset)), bucket)
            for day, bucket in merged_partitions
            for offset in (-1, 0, 1)
        }
        alert_dates = F.sequence(_utc_date("first_dt"), "end_date")
        partition_keys = F.transform(
            alert_dates, lambda day: F.concat_ws("/", day, "site_bucket")
        )
        is_affected = F.arrays_overlap(
            partition_keys,
            F.split(F.lit(" ".join(map("/".join, nearby_partitions))), " "),
        )
        min_day_by_bucket = {
            bucket: day for day, bucket in sorted(nearby_partitions, reverse=True)
        }
        bucket_partitions = self._alerts.partitions_with(
            "site_bucket", min_day_by_bucket
        )
        candidate_alerts = self._alerts.read(
            {(day, n) for day, n in bucket_partitions if day >= min_day_by_bucket[n]}
        )
        affected_alert_days = candidate_alerts.filter(is_affected).withColumn(
            "utc_date", F.explode(alert_dates)
        )
        affected_partitions = nearby_partitions | self._instants.partitions_of(
            affected_alert_days
        )

        recomputed_alerts = find_alerts(
            self._instants.read(affected_partitions)
        ).select("*", _utc_date("last_dt").alias("end_date"), self._buckets.column())
        unchanged_alerts = self._alerts.read(affected_partitions).filter(~is_affected)
        self._alerts.rewrite(
            unchanged_alerts.unionByName(recomputed_alerts.filter(is_affected)),
            affected_partitions,
        )


def find_alerts(instants: DataFrame) -> DataFrame:
    """Sessionize deduplicated poor readings and return the sessions long enough to be alerts.

    Readings in the same ``MAX_GAP_SECONDS`` time bin always share a session. They are pre-aggregated,
    so the per-site window sees one row per hour however often the site reports.
    """
    time_bins = instants.groupBy(*SITE, F.floor(F.col("dt") / MAX_GAP_SECONDS)).agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("n_instants"),
        F.max("aqi").alias("peak_aqi"),
    )
    site_window = Window.partitionBy(*SITE).orderBy("first_dt")
    is_new_session = (
        F.col("first_dt") - F.lag("last_dt").over(site_window) > MAX_GAP_SECONDS
    )
    sessionized = time_bins.withColumn(
        "spell", F.count_if(is_new_session).over(site_window)
    )
    sessions = sessionized.groupBy(*SITE, "spell").agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("n_instants").alias("n_instants"),
        F.max("peak_aqi").alias("peak_aqi"),
    )
    return sessions.filter(
        F.col("last_dt") - F.col("first_dt") >= MIN_ALERT_SECONDS
    ).drop("spell")


def _get_max_aqi_per_instant(instants: DataFrame) -> DataFrame:
    return instants.groupBy(*SITE, "dt", "utc_date", "site_bucket").agg(
        F.max("aqi").alias("aqi")
    )


def _utc_date(col_name: str) -> Column:
    return local_date(F.col(col_name), "UTC")
