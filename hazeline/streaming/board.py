"""A current-conditions board with the latest and previous valid AQI for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.clock import local_clock
from hazeline.functions.values import aqi_category, valid_aqi
from hazeline.operators.dedup import precedence_order, top_n_per_key
from hazeline.operators.documents import get_keyed_readings
from hazeline.schema import AQI_LABELS, LOCAL_ZONE, SITE
from hazeline.sources.raw import RawLayer
from hazeline.sources.table import SITE_BUCKETS, ParquetTable, SiteBuckets
from hazeline.streaming.control import StreamSettings

_ENTRY_SCHEMA = "lat DOUBLE, lon DOUBLE, dt BIGINT, landed_at TIMESTAMP_NTZ, aqi INT, site_bucket INT"


class ConditionsBoard:
    """Stores each site's latest two readings, partitioned by site bucket; older ones are not needed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = LOCAL_ZONE,
        site_buckets: int = SITE_BUCKETS,
    ):
        self.zone = zone
        self._entries = ParquetTable(spark, path, _ENTRY_SCHEMA, ["site_bucket"], SITE)
        self._buckets = SiteBuckets(self._entries.folder, site_buckets)

    def follow(self, raw: RawLayer, settings: StreamSettings) -> StreamingQuery:
        """Start or resume the stream."""
        entries = _select_candidate_readings(
            raw.read_stream(settings.max_bytes_per_trigger)
        ).select(
            *SITE,
            "dt",
            "landed_at",
            F.col("aqi").cast("int"),
            self._buckets.column(),
        )
        return settings.start(
            entries,
            lambda batch_df, _: self._entries.merge(batch_df, _get_latest_two_per_site),
        )

    def read(self) -> DataFrame:
        """Return one row per site."""
        entry = F.struct("dt", "aqi")
        by_site = self._entries.read().groupBy(*SITE)
        latest_two = by_site.agg(
            F.max(entry).alias("last"), F.min(entry).alias("first")
        )
        previous = F.when(F.col("first.dt") < F.col("dt"), F.col("first"))
        return latest_two.select(*SITE, "last.*", "first").select(
            *SITE,
            "dt",
            local_clock(F.col("dt"), self.zone).alias("ts_local"),
            "aqi",
            aqi_category().alias("aqi_category"),
            previous["dt"].alias("previous_dt"),
            previous["aqi"].alias("previous_aqi"),
        )


def _select_candidate_readings(documents: DataFrame) -> DataFrame:
    """Select readings with a valid AQI, limited to their latest two timestamps per document."""
    valid_elements = F.filter(
        "list", lambda element: element["main"]["aqi"].isin(*AQI_LABELS)
    )
    second_latest_dt = F.get(
        F.sort_array(F.array_distinct(valid_elements["dt"]), asc=False), 1
    )
    readings = get_keyed_readings(documents.withColumn("second_dt", second_latest_dt))
    return readings.filter(
        valid_aqi().isNotNull() & F.expr("dt >= coalesce(second_dt, dt)")
    )


def _get_latest_two_per_site(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by site and timestamp, then keep the latest two per site."""
    latest_aqi = F.max_by("aqi", F.struct("landed_at", -F.col("aqi")))
    deduplicated = entries.groupBy(*SITE, "dt", "site_bucket").agg(
        F.max("landed_at").alias("landed_at"), latest_aqi.alias("aqi")
    )
    return top_n_per_key(deduplicated, SITE, precedence_order(["dt"]), 2)
