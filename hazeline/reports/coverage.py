"""Detect gaps and stuck values in each site's readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import HOUR, day_bounds, occurs_in, unix_time
from hazeline.functions.values import valid_amount, valid_aqi
from hazeline.operators.series import SITE_DAY, with_local_date
from hazeline.schema import LOCAL_ZONE, POLLUTANTS, SITE


def reading_gaps(
    readings: DataFrame, max_seconds: int = HOUR, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find gaps longer than ``max_seconds`` between a site's consecutive readings.

    No such gap fits inside a time bucket of that length, so only the first and last readings of
    each bucket are compared.
    """
    ts_local = F.col("ts_local")
    epoch_micros = unix_time(ts_local, zone) * 1_000_000 + _microsecond(ts_local)
    max_micros = max_seconds * 1_000_000
    buckets = (
        readings.filter(occurs_in(ts_local, zone))
        .withColumn("instant", epoch_micros)
        .groupBy(*SITE, F.expr(f"instant div {max_micros}"))
        .agg(
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            F.min(ts_local).alias("first_ts"),
            F.max(ts_local).alias("last_ts"),
        )
    )
    site_window = Window.partitionBy(*SITE).orderBy("first")
    gaps = buckets.select(
        *SITE,
        F.lag("last_ts").over(site_window).alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
        (F.col("first") - F.lag("last").over(site_window)).alias("micros"),
    )
    gap_seconds = F.expr("micros div 1000000")
    return (
        gaps.filter(F.col("micros") > max_micros)
        .withColumn("gap_seconds", gap_seconds)
        .drop("micros")
    )


def _microsecond(timestamp: Column) -> Column:
    return (F.extract(F.lit("SECOND"), timestamp) % 1 * 1_000_000).cast("long")


def refetch_plan(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the site-days with an hour that has no valid AQI, and the time range to refetch."""
    ts_local = F.col("ts_local")
    local_date = F.col("local_date")
    is_valid = valid_aqi().isNotNull() & occurs_in(ts_local, zone)
    hour_bit = F.when(is_valid, F.expr("shiftleft(1, hour(ts_local))"))
    hour_masks = (
        with_local_date(readings)
        .groupBy(*SITE_DAY)
        .agg(F.bit_or(hour_bit).alias("hours"))
    )

    # Fill in the missing dates between each observed date and the next.
    next_date = F.lead(local_date).over(Window.partitionBy(*SITE).orderBy(local_date))
    date_ranges = hour_masks.select(
        *SITE, local_date.alias("seen"), "hours", (next_date - 1).alias("until")
    )
    date_spine = date_ranges.withColumn(
        "local_date", F.explode(F.sequence("seen", F.coalesce("until", "seen")))
    )
    start_ts, end_ts = day_bounds(local_date, zone)
    expected_hours = F.least(F.ceil((end_ts - start_ts + 1) / HOUR), F.lit(24)).cast(
        "int"
    )
    covered_hours = F.coalesce(
        F.when(local_date == F.col("seen"), F.bit_count("hours")), F.lit(0)
    )
    return date_spine.select(
        *SITE_DAY,
        expected_hours.alias("expected_hours"),
        (expected_hours - covered_hours).alias("missing_hours"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
    ).filter("missing_hours > 0")


def stuck_values(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive readings in which a site repeats one positive pollutant value.

    Pairs of consecutive equal readings are merged into runs. Merging happens within each site-day
    first, which spreads a high-volume site over many tasks. Only the partial runs that include a
    day's first or last reading are then merged across days.
    """
    repeated_values = {
        name: F.when(F.col(name) == F.col(f"previous.{name}"), F.col(name))
        for name in POLLUTANTS
    }
    id_cols = [*SITE_DAY, "at_edge", "first_ts", "last_ts", "links"]
    repeated_pairs = (
        _with_previous(readings)
        .withColumns(
            {
                **repeated_values,
                "first_ts": F.col("previous.ts_local"),
                "links": F.lit(1),
            }
        )
        .withColumnRenamed("ts_local", "last_ts")
        .dropna("all", subset=list(POLLUTANTS))
        .unpivot(id_cols, list(POLLUTANTS), "pollutant", "stuck_value")
        .filter("stuck_value IS NOT NULL")
    )
    meets_min_length = F.col("links") + 1 >= min_readings
    daily_runs = _merge_adjacent_chains(repeated_pairs, "local_date").filter(
        F.col("at_edge") | meets_min_length
    )
    keyed_runs = daily_runs.withColumn(
        "inside_day", F.when(~F.col("at_edge"), F.col("local_date"))
    )
    runs = _merge_adjacent_chains(keyed_runs, "inside_day").filter(meets_min_length)
    return runs.selectExpr(
        *SITE,
        "pollutant",
        "first_ts",
        "last_ts",
        "links + 1 AS n_readings",
        "stuck_value",
    )


def _with_previous(readings: DataFrame) -> DataFrame:
    """Keep only positive amounts and add the site's ``previous`` reading, across day boundaries."""
    positive_amounts = {
        name: F.nullif(valid_amount(name), F.lit(0.0)) for name in POLLUTANTS
    }
    reading = F.struct("ts_local", *POLLUTANTS)
    day_window = Window.partitionBy(*SITE_DAY).orderBy("ts_local")
    cleaned = (
        with_local_date(readings)
        .withColumns(positive_amounts)
        .select(*SITE_DAY, "ts_local", *POLLUTANTS)
    )
    flagged = cleaned.withColumns(
        {
            "previous": F.lag(reading).over(day_window),
            "at_edge": F.lead("ts_local").over(day_window).isNull(),
        }
    ).withColumn("opens_day", F.isnull("previous"))
    boundary_rows = flagged.filter("opens_day OR at_edge").withColumns(
        {
            "previous": F.lag(reading).over(
                Window.partitionBy(*SITE).orderBy("ts_local")
            ),
            "at_edge": F.lit(True),
        }
    )
    return flagged.filter("NOT opens_day").unionByName(
        boundary_rows.filter("opens_day")
    )


def _merge_adjacent_chains(runs: DataFrame, partition_col: str) -> DataFrame:
    """Merge adjacent runs, where one run's ``first_ts`` equals the previous run's ``last_ts``."""
    group_keys = [*SITE, "pollutant", partition_col]
    window = Window.partitionBy(*group_keys).orderBy("first_ts")
    is_new_run = F.col("first_ts") != F.lag("last_ts").over(window)
    return (
        runs.withColumn("run", F.count_if(is_new_run).over(window))
        .groupBy(*group_keys, "run", "stuck_value")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("links").alias("links"),
            F.bool_or("at_edge").alias("at_edge"),
        )
    )
