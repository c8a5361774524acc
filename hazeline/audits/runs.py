"""Audits of the processed layer's reruns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.conform import reading_time
from hazeline.operators.constraints import all_not_null
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.schema import KEY, MEASURES, RUN_SCHEMA


def rerun_differences(runs: DataFrame) -> DataFrame:
    """Count the keys each run added, dropped, revised or repeated since the day's previous run.

    Rows are deduplicated per run and key before comparison, and the remaining steps use only
    per-run counts. ``n_unusable`` counts rows with an incomplete key. A run containing only such
    rows is still reported, with all of the previous run's keys counted as dropped.
    """
    readings_df = runs.withColumn("ts_local", reading_time())
    all_runs_df = readings_df.groupBy(*RUN_SCHEMA.names).agg(
        F.count_if(~all_not_null(*KEY)).alias("n_unusable")
    )
    valid_df = readings_df.filter(all_not_null(*KEY))
    deduped_df = first_per_key(
        valid_df, [*RUN_SCHEMA.names, *KEY], precedence_order([], MEASURES)
    )
    key_window = Window.partitionBy("batch_day", *KEY).orderBy("run_tag")
    measures = F.struct(*MEASURES)
    compared_df = deduped_df.select(
        *RUN_SCHEMA.names,
        F.lag("run_tag").over(key_window).alias("last_seen_in"),
        (measures == F.lag(measures).over(key_window)).alias("same"),
    )
    counts_df = compared_df.groupBy(*compared_df.columns).agg(F.count("*").alias("n"))

    day_window = Window.partitionBy("batch_day").orderBy("run_tag")
    run_counts_df = counts_df.groupBy(*RUN_SCHEMA.names).agg(
        F.sum("n").alias("n_keys"),
        F.collect_list(F.struct("last_seen_in", "same", "n")).alias("tallies"),
    )
    run_stats_df = all_runs_df.join(run_counts_df, RUN_SCHEMA.names, "left").fillna(
        {"n_keys": 0}
    )
    with_previous_df = run_stats_df.withColumns(
        {
            "previous_tag": F.lag("run_tag").over(day_window),
            "n_before": F.lag("n_keys", default=0).over(day_window),
        }
    )
    matched_key_counts = {
        name: F.expr(
            "aggregate(coalesce(tallies, array()), 0L, (n, t) ->"
            f" n + IF(t.last_seen_in = previous_tag AND t.same = {is_unchanged}, t.n, 0))"
        )
        for name, is_unchanged in (("n_revised", False), ("n_repeated", True))
    }
    return with_previous_df.withColumns(matched_key_counts).selectExpr(
        *RUN_SCHEMA.names,
        "previous_tag",
        "n_keys",
        "n_keys - n_revised - n_repeated AS n_added",
        "n_before - n_revised - n_repeated AS n_dropped",
        *matched_key_counts,
        "n_unusable",
    )
