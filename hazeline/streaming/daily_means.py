"""Daily aggregates per site, updated incrementally as documents and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.clock import local_date
from hazeline.functions.values import valid_amount, valid_aqi
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.operators.documents import get_keyed_readings
from hazeline.operators.series import SITE_DAY, daily_aggregates
from hazeline.schema import LOCAL_ZONE, SITE
from hazeline.sources.raw import RawLayer
from hazeline.sources.table import SITE_BUCKETS, ParquetTable, SiteBuckets
from hazeline.streaming.control import StreamSettings

_INSTANT_SCHEMA = (
    "lat DOUBLE, lon DOUBLE, dt BIGINT, landed_at TIMESTAMP_NTZ, aqi BIGINT, pm25_ugm3 DOUBLE,"
    " local_date DATE, site_bucket INT"
)
_DAILY_STATS_SCHEMA = (
    "lat DOUBLE, lon DOUBLE, local_date DATE, n_readings BIGINT, max_aqi INT, mean_pm25 DOUBLE,"
    " site_bucket INT"
)


class DailyMeans:
    """Upserts readings by site and timestamp, so a correction replaces its original."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = LOCAL_ZONE,
        site_buckets: int = SITE_BUCKETS,
    ):
        self.zone = zone
        partition_cols = ["local_date", "site_bucket"]
        self._instants = ParquetTable(
            spark, f"{path}/instants", _INSTANT_SCHEMA, partition_cols
        )
        self._figures = ParquetTable(
            spark, f"{path}/figures", _DAILY_STATS_SCHEMA, partition_cols
        )
        self._buckets = SiteBuckets(self._instants.folder, site_buckets)

    def follow(self, raw: RawLayer, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the stream."""
        readings = get_keyed_readings(
            raw.read_stream(settings.max_bytes_per_trigger)
        ).select(
            *SITE,
            "dt",
            "landed_at",
            valid_aqi().alias("aqi"),
            valid_amount("pm25_ugm3").alias("pm25_ugm3"),
            local_date(F.col("dt"), self.zone).alias("local_date"),
            self._buckets.column(),
        )
        return settings.start(readings.filter("local_date IS NOT NULL"), self._apply)

    def read(self) -> DataFrame:
        """Return one row per site and local date."""
        return self._figures.read().drop("site_bucket")

    def _apply(self, readings: DataFrame, _: int) -> None:
        affected_partitions = self._instants.merge(readings, _get_latest_per_instant)
        by_site_day = self._instants.read(affected_partitions).groupBy(
            *SITE_DAY, "site_bucket"
        )
        self._figures.overwrite(by_site_day.agg(*daily_aggregates()))


def _get_latest_per_instant(readings: DataFrame) -> DataFrame:
    return first_per_key(
        readings, [*SITE, "dt"], precedence_order(["landed_at"], ["aqi", "pm25_ugm3"])
    )
