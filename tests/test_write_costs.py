"""Test shuffle counts and output file sizes for write jobs."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazeline.lineage import checkpoint
from hazeline.operators.cleaning import clean_documents
from hazeline.operators.dedup import first_per_key, first_per_key_colocated
from hazeline.operators.skew import bloom_filter_join
from hazeline.plans.clean import clean_days
from hazeline.plans.mirror import sync_dates
from hazeline.plans.upkeep import reclean_table
from hazeline.sources.journal import Journal
from hazeline.sources.sandbox import Sandbox
from hazeline.sources.table import ParquetTable
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.control import StreamSettings
from hazeline.streaming.stages import follow_days
from tests.builders import (
    SUMMER_DAY,
    WINTER_DAY,
    list_data_files,
    document,
    make_df,
    reading,
    make_run_row,
    collect_sorted_values,
)
from tests.test_physical_plans import explain_plan


@pytest.fixture
def shuffles(monkeypatch) -> list[str]:
    """Record the shuffle Exchange nodes in the plan of every Parquet write."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        exchanges.extend(
            line
            for line in explain_plan(writer._df).splitlines()
            if " Exchange " in line
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return exchanges


def test_upsert_shuffles_once_and_writes_one_file_per_date(
    spark, tmp_path, shuffles, many_tasks
):
    table = Warehouse(spark, str(tmp_path), site_buckets=1)
    rows = [
        make_run_row(day, site=(n / 2, 1.0))
        for day in (SUMMER_DAY, WINTER_DAY)
        for n in range(20)
    ]
    table.restore(make_df("warehouse_readings", rows))
    shuffles.clear()
    table.upsert(make_df("processed_readings", [row | {"aqi": 5} for row in rows[::2]]))
    assert len(shuffles) == 1
    assert len(list_data_files(tmp_path)) == 2
    assert collect_sorted_values(table.read(), "aqi") == [2] * 20 + [5] * 20


def test_dedup_splits_large_group_and_reduces_hot_key_before_shuffle(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "int(id < 10) AS part", "least(id, 1000) AS key", "id"
    )
    order_by = [F.desc("id")]
    result_df = first_per_key_colocated(df, ["part"], ["key"], order_by, share_rows=100)
    assert "Partial" in explain_plan(result_df).rpartition(" Exchange ")[2]
    assert collect_sorted_values(result_df) == collect_sorted_values(
        first_per_key(df, ["key"], order_by)
    )
    partition_counts_df = (
        result_df.select("part", F.spark_partition_id())
        .distinct()
        .groupBy("part")
        .count()
    )
    partition_counts = dict(partition_counts_df.collect())
    assert partition_counts[1] == 1 and partition_counts[0] > 4


def test_sync_dates_does_not_shuffle(spark, lake, shuffles):
    replica = Warehouse(spark, lake.folder / "copy", site_buckets=1)
    lake.warehouse.restore(make_df("warehouse_readings", [reading(SUMMER_DAY, aqi=5)]))
    replica.restore(
        make_df("warehouse_readings", [reading(SUMMER_DAY), reading(WINTER_DAY)])
    )
    shuffles.clear()
    sync_dates([SUMMER_DAY, WINTER_DAY], lake.warehouse, replica)
    assert shuffles == []
    assert collect_sorted_values(replica.read()) == collect_sorted_values(
        lake.warehouse.read()
    )


def test_sync_replaces_mispartitioned_rows_only_for_requested_dates(spark, lake):
    mispartitioned_rows = [
        reading(day, day_local="2020-01-01") for day in (SUMMER_DAY, WINTER_DAY)
    ]
    lake.warehouse.restore(make_df("warehouse_readings", mispartitioned_rows))
    replica = Warehouse(spark, lake.folder / "copy", site_buckets=1)
    replica.copy_from(lake.warehouse)
    changes = [
        make_run_row(SUMMER_DAY),
        make_run_row(f"{SUMMER_DAY} 01:00", day_local="2020-01-02"),
    ]
    lake.warehouse.upsert(make_df("processed_readings", changes))
    sync_dates([SUMMER_DAY], lake.warehouse, replica)
    assert collect_sorted_values(replica.read(), "day_local") == [
        "2020-01-01",
        "2020-01-02",
        str(SUMMER_DAY),
    ]
    assert collect_sorted_values(replica.read()) == collect_sorted_values(
        lake.warehouse.read()
    )


def test_journal_load_and_rollback_each_shuffle_rows_once(lake, shuffles):
    incoming_rows = [
        make_run_row(SUMMER_DAY, tag, aqi=aqi) for tag, aqi in zip("aabb", (2, 1, 4, 3))
    ]
    journal = Journal(lake.warehouse)
    journal.replace_days(make_df("processed_readings", incoming_rows), [SUMMER_DAY])
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [3]
    # One shuffle is for the rows; the other is for the run list.
    assert len(shuffles) == 2
    shuffles.clear()
    journal.withdraw([(SUMMER_DAY, "b")])
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1]
    assert len(shuffles) == 1


def test_sandbox_compresses_documents_losslessly(spark, tmp_path, lake):
    documents_df = make_df(
        "raw_documents", [document(SUMMER_DAY, site=(n / 2, 1.0)) for n in range(50)]
    )
    layers = (lake.raw, Sandbox(spark, str(tmp_path)).raw)
    sizes = []
    for raw in layers:
        raw.write_documents(documents_df)
        sizes.append(
            sum(file.stat().st_size for file in Path(raw.folder.path).glob("*/part-*"))
        )
    uncompressed, compressed = (
        raw.read([SUMMER_DAY]).orderBy("coord").collect() for raw in layers
    )
    assert len(uncompressed) == 50 and compressed == uncompressed
    assert 0 < sizes[1] < sizes[0] / 2


def test_streaming_day_load_writes_journal_and_table_without_rebalancing(
    lake, shuffles
):
    settings = StreamSettings(lake.folder / "checkpoint")
    layers = lake.raw, lake.processed, lake.warehouse, lake.quarantine
    for hours, aqi in (([1, 2], 3), ([2, 3], 1)):
        incoming_df = make_df("raw_documents", [document(SUMMER_DAY, hours, aqi=aqi)])
        lake.raw.write_documents(incoming_df, append=True)
        follow_days(*layers, settings).awaitTermination()
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 1, 3]
    assert shuffles and not any(
        "local_date" in line or "filed_under" in line for line in shuffles
    )


def test_clean_days_shuffles_once_and_writes_one_file_per_day(
    lake, shuffles, many_tasks
):
    days = [SUMMER_DAY, WINTER_DAY]
    co_values = (0.0, -0.0, -1.0, None, 2.0, 2.0)
    sites = [(None, None), (0.0, 1.0), (-0.0, 1.0), (2.0, 1.0)]
    documents = [
        document(day, [1, 2], site, co=co)
        for day in days
        for site in sites
        for co in co_values
    ]
    lake.raw.write_documents(make_df("raw_documents", documents))
    clean_days(days, "a", lake.raw, lake.processed)
    assert len(shuffles) == 1
    assert len(lake.processed.files(days)) == 2
    processed_df = lake.processed.read(days).drop("run_tag")
    assert processed_df.count() == 36
    assert clean_documents(lake.raw.read(days)).exceptAll(processed_df).isEmpty()


def test_heavily_duplicated_rows_are_preaggregated_before_day_shuffle(spark):
    documents = [document(SUMMER_DAY, hours) for hours in ([1], [1], [1, 2], [2, 3])]
    duplicates_df = make_df("raw_documents", documents[:1] * 500)
    readings_df = clean_documents(
        make_df("raw_documents", documents), sample=lambda _: duplicates_df
    )
    assert "HashAggregate" in explain_plan(readings_df).rpartition(" Exchange ")[2]
    assert [ts.hour for ts in collect_sorted_values(readings_df, "ts_local")] == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("n_groups", [3, 600])
def test_colocated_dedup_adds_partitions_to_bound_partition_size(spark, n_groups):
    df = spark.range(12_000).selectExpr(f"id % {n_groups} AS part", "id")
    result_df = first_per_key_colocated(df, ["part"], ["id"], ["id"], share_rows=400)
    partition_sizes = collect_sorted_values(
        result_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 500


def test_site_stays_in_one_partition_unless_skewed(spark):
    df = spark.range(4000).selectExpr(
        "0 AS part", "least(id DIV 10, 200) AS site", "id"
    )
    result_df = first_per_key_colocated(
        df, ["part"], ["site", "id"], ["id"], 400, together=["site"]
    )
    partition_counts_df = (
        result_df.select("site", F.spark_partition_id())
        .distinct()
        .groupBy("site")
        .count()
    )
    assert dict(partition_counts_df.collect()) == dict.fromkeys(range(200), 1) | {
        200: 10
    }


def test_colocated_write_uses_small_input_splits_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    incompressible_df = session.range(0, 1_500_000, 1, 2).selectExpr(
        "1 AS part", "xxhash64(id) AS value"
    )
    incompressible_df.write.parquet(str(tmp_path / "source"))
    source_df = session.read.parquet(str(tmp_path / "source"))
    table = ParquetTable(session, str(tmp_path / "table"), source_df.schema, ["part"])
    table.overwrite(source_df, gathered=True)
    assert len(table.read().inputFiles()) == 2 and table.read().count() == 1_500_000
    assert source_df.select(F.spark_partition_id()).distinct().count() == 1


def test_incoming_keys_are_shuffled_only_when_key_conflicts_are_possible(
    lake, monkeypatch
):
    plans = []

    def spy_checkpoint(df):
        plans.append(explain_plan(df))
        return checkpoint(df)

    monkeypatch.setattr("hazeline.sources.journal.checkpoint", spy_checkpoint)
    existing_rows = [
        reading(ts, aqi=1) for ts in (SUMMER_DAY, WINTER_DAY, f"{WINTER_DAY} 01:00")
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    journal = Journal(lake.warehouse)
    for ts, expected in ((WINTER_DAY, [1, 3]), (SUMMER_DAY, [1, 1, 3])):
        incoming_df = make_df(
            "processed_readings", [make_run_row(ts, day=SUMMER_DAY, aqi=3)]
        )
        journal.replace_days(incoming_df, [SUMMER_DAY])
        assert collect_sorted_values(lake.warehouse.read(), "aqi") == expected
    journal.replace_days(
        make_df("processed_readings", [make_run_row(WINTER_DAY)]), [WINTER_DAY]
    )
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [2, 3]
    assert " Exchange " in plans[0] and " Exchange " not in plans[-1]


def test_reclean_fixes_invalid_and_mispartitioned_rows_without_shuffle(lake, shuffles):
    clean_rows = [
        reading(f"{SUMMER_DAY} 0{hour}:00", aqi_category="Fair") for hour in range(4)
    ]
    overrides = [
        {},
        {"co_ugm3": float("nan")},
        {"no_ugm3": -1.0},
        {"day_local": str(WINTER_DAY)},
    ]
    existing_rows = [
        row | override for row, override in zip(clean_rows, overrides, strict=True)
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    shuffles.clear()
    changed_df = reclean_table(lake.warehouse)
    assert shuffles == []
    assert collect_sorted_values(changed_df, "ts_local") == [
        row["ts_local"] for row in clean_rows[1:]
    ]
    assert collect_sorted_values(lake.warehouse.read()) == collect_sorted_values(
        make_df("warehouse_readings", clean_rows)
    )


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_bloom_filter_join_matches_left_join_regardless_of_filter_saturation(
    spark, sieve_words
):
    large_df = spark.range(500).selectExpr("nullif(id % 400, 7) AS key", "id")
    small_df = spark.range(60).selectExpr("nullif(id % 50 * 7, 7) AS key", "id AS mark")
    result_df = bloom_filter_join(large_df, small_df, ["key"], sieve_words)
    assert collect_sorted_values(result_df) == collect_sorted_values(
        large_df.join(small_df, "key", "left")
    )
