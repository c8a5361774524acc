"""Aggregations for the dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.values import (
    aqi_category,
    map_codes_to_labels,
    valid_amount,
    valid_aqi,
)
from hazeline.operators.dedup import top_n_per_key
from hazeline.operators.series import SITE_DAY, representative_days, with_local_date
from hazeline.operators.zones import deduplicate_locations
from hazeline.schema import AQI_LABELS, POLLUTANTS, SITE


def _mean(pollutant: str) -> Column:
    return F.avg(valid_amount(pollutant)).alias(
        f"mean_{pollutant.removesuffix('_ugm3')}"
    )


def daily_site_summary(readings: DataFrame) -> DataFrame:
    """Compute coverage, max AQI and pollutant means per site-day in one fixed-width aggregation."""
    first_ts_per_level = [
        F.min(F.when(F.col("aqi") == level, F.col("ts_local")))
        for level in sorted(AQI_LABELS, reverse=True)
    ]
    max_aqi = F.max(valid_aqi())
    return (
        with_local_date(readings)
        .groupBy(*SITE_DAY)
        .agg(
            F.count("*").alias("n_readings"),
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1, hour(ts_local))))) AS n_hours"
            ),
            max_aqi.alias("max_aqi"),
            map_codes_to_labels(max_aqi, AQI_LABELS).alias("worst_category"),
            F.coalesce(*first_ts_per_level).alias("worst_ts"),
            *map(_mean, POLLUTANTS),
        )
    )


def category_rollup(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the share of readings in each AQI category by town, by province and overall.

    Readings are pre-aggregated per site before the join with locations to avoid hot keys.
    """
    area_cols = ("province", "town")
    site_lookup = deduplicate_locations(locations, *area_cols).withColumns(
        {name: F.nullif(F.lower(F.trim(name)), F.lit("")) for name in area_cols}
    )
    site_counts = readings.groupBy(*SITE, valid_aqi().alias("aqi")).agg(
        F.count("*").alias("n")
    )
    enriched = (
        site_counts.join(site_lookup, list(SITE), "left")
        .withColumn("category", aqi_category())
        .fillna({"province": "unknown", "town": "unknown", "category": "Missing"})
    )
    groups = [["category", *area_cols[:depth]] for depth in range(len(area_cols) + 1)]
    rollup = enriched.groupingSets(groups, "category", *area_cols).agg(
        F.sum("n").alias("n_readings")
    )
    area_level = (
        F.when(F.isnotnull("town"), "town")
        .when(F.isnotnull("province"), "province")
        .otherwise("total")
    )
    share = F.col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy(*area_cols)
    )
    return rollup.select(
        area_level.alias("area_level"),
        *area_cols,
        "category",
        "n_readings",
        share.alias("share"),
    ).fillna("", list(area_cols))


def worst_sites_daily(readings: DataFrame, places: int = 10) -> DataFrame:
    """Return each date's top sites by mean PM2.5, among those with enough hourly coverage."""
    daily_means = representative_days(readings, ["pm25_ugm3"])
    ranked = top_n_per_key(
        daily_means, ["local_date"], [F.round("day_mean", 6).desc(), *SITE], places
    )
    mean_pm25 = F.col("day_mean").alias("mean_pm25")
    return ranked.select("local_date", "place", *SITE, "n_hours", mean_pm25)


def weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute means per site, weekday and hour, plus NO2 relative to the site's overall mean."""
    no2 = valid_amount("no2_ugm3")
    profile = readings.groupBy(
        *SITE,
        (F.weekday("ts_local") + 1).alias("weekday_no"),
        F.hour("ts_local").alias("hour_no"),
    ).agg(
        F.count("*").alias("n_readings"),
        *map(_mean, ("no2_ugm3", "o3_ugm3", "pm25_ugm3")),
        F.sum(no2).alias("no2_sum"),
        F.count(no2).alias("no2_count"),
    )
    window = Window.partitionBy(*SITE)
    site_mean = F.try_divide(
        F.sum("no2_sum").over(window), F.sum("no2_count").over(window)
    )
    with_no2_index = profile.withColumn(
        "no2_index", F.try_divide("mean_no2", site_mean)
    )
    return with_no2_index.drop("no2_sum", "no2_count")
