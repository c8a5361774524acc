"""Network-wide quantiles, for colour scales and plausibility limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.values import valid_amount
from hazeline.schema import POLLUTANTS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.0004 with 99% confidence.
SKETCH_SIZE = 8192


def pollutant_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of each pollutant's valid values, per month and for ``all`` months.

    The readings are scanned once. The overall quantiles come from merging the monthly sketches.
    """
    month_start = F.trunc(F.col("ts_local").cast("date"), "month").alias("month_start")
    monthly_sketches = readings.groupBy(month_start).agg(
        *[
            F.kll_sketch_agg_double(valid_amount(p), SKETCH_SIZE).alias(p)
            for p in POLLUTANTS
        ]
    )
    month = F.substring(F.col("month_start").cast("string"), 1, 7)
    period_sketches = (
        monthly_sketches.unpivot("month_start", None, "pollutant", "sketch")
        .filter(F.kll_sketch_get_n_double("sketch") > 0)
        .withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("pollutant", "period")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in QUANTILES.items()
    ]
    n_values = F.kll_sketch_get_n_double("sketch").alias("n_values")
    return period_sketches.select("pollutant", "period", n_values, *estimates)
