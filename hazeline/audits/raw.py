"""Audits of the raw layer's documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import (
    HOUR,
    timestamp_ntz_to_seconds,
    local_date,
    unix_time,
)
from hazeline.functions.values import null_if_negative, valid_aqi
from hazeline.operators.cleaning import local_readings
from hazeline.operators.constraints import all_not_null
from hazeline.operators.documents import flatten_readings
from hazeline.operators.requests import with_fetch_window
from hazeline.schema import COMPONENTS, FETCH_ZONE, KEY, LOCAL_ZONE, MEASURES, SITE

# The local hour at which a batch is due on the following day, and the grace period after it.
BATCH_DUE_HOUR = 5
LATE_THRESHOLD_SECONDS = 6 * HOUR


def arrival_delay_seconds(zone: str = LOCAL_ZONE) -> Column:
    """Return the delay in whole seconds from a batch's due time to the document's arrival."""
    next_day = F.date_add("batch_day", 1).cast("timestamp_ntz")
    due_ts = unix_time(F.timestamp_add("HOUR", F.lit(BATCH_DUE_HOUR), next_day), zone)
    return timestamp_ntz_to_seconds(F.col("landed_at")) - due_ts


def is_late_arrival(zone: str = LOCAL_ZONE) -> Column:
    """Return whether a document arrived after its batch's grace period."""
    return arrival_delay_seconds(zone) > LATE_THRESHOLD_SECONDS


def late_landings(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count late documents and the sites that a rerun would add or revise, per batch day."""
    site_stats_df = documents.groupBy("batch_day", "coord.lat", "coord.lon").agg(
        F.count("*").alias("n"),
        F.count_if(is_late_arrival(zone)).alias("late"),
        F.max(arrival_delay_seconds(zone)).alias("delay"),
    )
    has_late = all_not_null(*SITE) & (F.col("late") > 0)
    return site_stats_df.groupBy("batch_day").agg(
        F.sum("n").alias("n_documents"),
        F.sum("late").alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(has_late & (F.col("late") == F.col("n"))).alias("n_sites_missed"),
        F.count_if(has_late & (F.col("late") < F.col("n"))).alias("n_sites_revised"),
    )


def cleaning_audit(documents: DataFrame) -> DataFrame:
    """Count raw values that are missing, nulled by cleaning or kept, per batch day and field."""
    fields = {"aqi": ("aqi", valid_aqi())}
    fields |= {
        field: (name, null_if_negative(F.col(name)))
        for field, name in COMPONENTS.items()
    }

    def build_field_stats(name: str, cleaned: Column) -> Column:
        return F.struct(
            (F.count("item_no") - F.count(name)).alias("missing"),
            (F.count(name) - F.count(cleaned)).alias("invalid"),
            F.count(cleaned).alias("kept"),
            F.max(cleaned).cast("double").alias("greatest"),
        )

    site_stats_df = (
        flatten_readings(documents, keep_empty=True)
        .groupBy("batch_day", *SITE)
        .agg(*[build_field_stats(*spec).alias(field) for field, spec in fields.items()])
        .unpivot(["batch_day", *SITE], None, "field_name", "counts")
    )
    return site_stats_df.groupBy("batch_day", "field_name").agg(
        F.sum("counts.missing").alias("n_missing"),
        F.sum("counts.invalid").alias("n_invalid"),
        F.sum("counts.kept").alias("n_kept"),
        F.count_if(all_not_null(*SITE) & (F.col("counts.invalid") > 0)).alias(
            "n_sites_invalid"
        ),
        F.max("counts.greatest").alias("max_kept"),
    )


def key_conflicts(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Find duplicate keys and classify each as a repeat, a value conflict or a clock change.

    Grouping sets reduce each key to one row per batch day and one per variant (distinct set of
    measures), which are then counted. Both steps use partial aggregation before the shuffle, so a
    key can have any number of duplicates and variants. A local time maps to at most two instants.
    """
    grouped_df = (
        local_readings(documents, zone)
        .filter(all_not_null(*KEY))
        .groupingSets(
            [[*KEY, "batch_day"], [*KEY, *MEASURES]], *KEY, "batch_day", *MEASURES
        )
        .agg(
            (F.grouping("batch_day") == 1).alias("is_variant"),
            F.count("*").alias("copies"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    is_variant = F.col("is_variant")
    key_stats_df = grouped_df.groupBy(*KEY).agg(
        F.sum(F.when(is_variant, F.col("copies"))).alias("n_readings"),
        ((F.max("last_dt") > F.min("first_dt")).cast("long") + 1).alias("n_instants"),
        F.count_if(~is_variant).alias("n_batches"),
        F.count_if(is_variant).alias("n_variants"),
    )
    cause = (
        F.when(F.col("n_instants") > 1, "clock_change")
        .when(F.col("n_variants") > 1, "conflict")
        .otherwise("repeat")
    )
    return key_stats_df.filter("n_readings > 1").withColumn("cause", cause)


def batch_day_spill(
    documents: DataFrame, window_zone: str = FETCH_ZONE, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count readings per batch and local date, and how many fall outside the fetch window."""
    readings_df = flatten_readings(with_fetch_window(documents, window_zone))
    is_outside_window = ~F.col("dt").between(F.col("start_ts"), F.col("end_ts"))
    site_stats_df = (
        readings_df.filter("dt IS NOT NULL")
        .groupBy("batch_day", local_date(F.col("dt"), zone).alias("local_date"), *SITE)
        .agg(F.count("*").alias("n"), F.count_if(is_outside_window).alias("outside"))
    )
    return site_stats_df.groupBy("batch_day", "local_date").agg(
        F.datediff("local_date", "batch_day").alias("days_off"),
        F.sum("n").alias("n_readings"),
        F.count_if(all_not_null(*SITE)).alias("n_sites"),
        F.sum("outside").alias("n_outside_window"),
    )
