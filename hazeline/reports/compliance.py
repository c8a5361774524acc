"""Compliance reports that compare readings with the configured AQI concentration bands."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hazeline.functions.values import is_valid_amount, valid_aqi
from hazeline.operators.series import representative_days, streak_id
from hazeline.schema import KEY, POLLUTANTS, SITE

LIMIT_LEVEL = 3


def _collect_aqi_bands(bands: DataFrame) -> list[Row]:
    """Collect the band configuration so it can be inlined into expressions, avoiding a join."""
    return bands.filter(F.col("pollutant").isin(*POLLUTANTS)).collect()


def limit_exceedances(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Count days whose mean reaches the limit, and their longest streak, per site and pollutant."""
    limits = {
        b.pollutant: b.lower_ugm3
        for b in _collect_aqi_bands(bands)
        if b.aqi_level == LIMIT_LEVEL
    }
    limit = F.coalesce(
        *[F.when(F.col("pollutant") == name, value) for name, value in limits.items()],
        F.lit(None).cast("double"),
    )
    daily_means = (
        representative_days(readings, list(limits) or POLLUTANTS)
        .withColumn("limit_ugm3", limit)
        .filter("limit_ugm3 IS NOT NULL")
        .withColumn("is_over", F.round("day_mean", 6) >= F.col("limit_ugm3"))
    )
    group_keys = [*SITE, "pollutant", "limit_ugm3"]
    streaks = (
        daily_means.withColumn(
            "streak", streak_id([*group_keys, "is_over"], F.unix_date("local_date"))
        )
        .groupBy(*group_keys, "is_over", "streak")
        .agg(F.count("*").alias("days"), F.max("day_mean").alias("worst"))
    )
    days_over = F.when(F.col("is_over"), F.col("days")).otherwise(0)
    return streaks.groupBy(*group_keys).agg(
        F.sum("days").alias("days_judged"),
        F.sum(days_over).alias("days_over"),
        F.max(days_over).alias("longest_streak"),
        F.max("worst").alias("worst_mean"),
    )


def dominant_pollutant(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each reading's band-based AQI, dominant pollutant and difference from reported AQI."""
    band_rows = _collect_aqi_bands(bands)

    def get_aqi_level(name: str) -> Column:
        band_cases = [
            F.when(F.col(name) >= band.lower_ugm3, band.aqi_level)
            for band in sorted(band_rows, key=lambda band: -band.aqi_level)
            if band.pollutant == name
        ]
        return F.when(
            is_valid_amount(name), F.coalesce(*band_cases, F.lit(None).cast("int"))
        )

    levels = readings.withColumns({name: get_aqi_level(name) for name in POLLUTANTS})
    band_aqi = F.col("band_aqi")
    dominant = F.coalesce(
        *[F.when(F.col(name) == band_aqi, name) for name in POLLUTANTS]
    )
    return levels.withColumn("band_aqi", F.greatest(*POLLUTANTS)).select(
        *KEY,
        band_aqi,
        dominant.alias("dominant"),
        (band_aqi - valid_aqi()).alias("aqi_difference"),
    )
