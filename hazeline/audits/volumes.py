"""Approximate batch volume metrics, computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.constraints import all_not_null
from hazeline.operators.documents import get_keyed_readings
from hazeline.schema import SITE
from hazeline.sources.table import ParquetTable

# Each HyperLogLog (HLL) sketch has 2 ** 14 registers, for a standard error below 1%.
REGISTER_BITS = 14

# Tracking this many sites keeps the frequency sketch's error below 0.1% of the row count.
TRACKED_SITES = 4096

_DAILY_SKETCH_SCHEMA = "n_readings BIGINT, sites BINARY, keys BINARY, batch_day DATE"


class DistinctCountSketches:
    """Persisted HLL sketches, a few kilobytes per batch day, that can be merged over any period."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, _DAILY_SKETCH_SCHEMA, ["batch_day"])

    def summarise(self, documents: DataFrame) -> None:
        """Overwrite the sketches for the batch days in ``documents``, keeping other partitions."""
        by_day = get_keyed_readings(documents).groupBy("batch_day")
        self.table.overwrite(
            by_day.agg(
                F.count("*").alias("n_readings"),
                F.hll_sketch_agg(F.xxhash64(*SITE), REGISTER_BITS).alias("sites"),
                F.hll_sketch_agg(F.xxhash64(*SITE, "dt"), REGISTER_BITS).alias("keys"),
            )
        )

    def by_period(self) -> DataFrame:
        """Count readings and estimate distinct sites and keys per day, month and ``all``."""
        day = F.col("batch_day").cast("string")
        period = F.explode(F.array(day, F.substring(day, 1, 7), F.lit("all")))
        return (
            self.table.read()
            .withColumn("period", period)
            .groupBy("period")
            .agg(
                F.sum("n_readings").alias("n_readings"),
                F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("approx_sites"),
                F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
            )
        )


def heavy_sites(runs: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the sites whose estimated share of a batch day's rows is at least ``min_share``.

    Each task shuffles one sketch per day, regardless of site cardinality.
    """
    top_k_df = (
        runs.filter(all_not_null(*SITE))
        .groupBy("batch_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.call_function(
                "approx_top_k",
                _site_key_string(),
                F.lit(int(1 / min_share) + 1),
                F.lit(TRACKED_SITES),
            ).alias("top"),
        )
    )
    sites_df = top_k_df.select(
        "batch_day", "n_rows", F.inline("top").alias("site", "approx_rows")
    )
    site_cols = [
        F.split("site", " ")[i].cast("double").alias(name)
        for i, name in enumerate(SITE)
    ]
    heavy_hitters_df = sites_df.filter(
        F.col("approx_rows") >= min_share * F.col("n_rows")
    )
    return heavy_hitters_df.select("batch_day", *site_cols, "n_rows", "approx_rows")


def _site_key_string() -> Column:
    """Encode the site key as a string, since the sketch does not support structs.

    The encoding is lossless, and adding zero normalizes -0.0 to 0.0.
    """
    return F.concat_ws(" ", *[F.col(name) + 0.0 for name in SITE])
