import os
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from hazeline.streaming import stages
from hazeline.streaming.alerts import PoorAirAlerts
from hazeline.streaming.board import ConditionsBoard
from hazeline.streaming.control import StreamSettings
from hazeline.streaming.daily_means import DailyMeans
from hazeline.streaming.progress import StageProgress
from hazeline.streaming.volumes import LandingVolumes
from tests.builders import (
    SUMMER_DAY,
    WINTER_DAY,
    list_data_files,
    document,
    make_df,
    reading,
    make_run_row,
    collect_sorted_values,
    window_start,
)
from tests.test_layers import write_file


class CrashingSettings(StreamSettings):
    """Stream settings that force a replay by failing after a micro-batch runs, before its commit."""

    def start(self, stream, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return super().start(stream, process_batch_and_fail)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"))


def catch_up(start_query, settings: StreamSettings, replayed: bool = False) -> None:
    if replayed:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(CrashingSettings(settings.checkpoint)).awaitTermination()
    start_query(settings).awaitTermination()


def land(lake, *documents: dict) -> None:
    lake.raw.write_documents(make_df("raw_documents", documents), append=True)


def test_each_new_file_triggers_full_reload_of_its_batch_day(lake, settings):
    start_query = partial(
        stages.follow_days, lake.raw, lake.processed, lake.warehouse, lake.quarantine
    )
    next_batch_first_hour = document(WINTER_DAY + timedelta(1), [0], aqi=1)
    land(lake, document(WINTER_DAY, [0]), next_batch_first_hour)
    catch_up(start_query, settings)
    land(lake, document(WINTER_DAY, [1]))
    catch_up(start_query, settings)
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 2, 2]

    lake.raw.write_documents(
        make_df("raw_documents", [document(WINTER_DAY, [7], aqi=5)])
    )
    catch_up(start_query, settings)
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 5]


def test_cleaning_deduplicates_across_micro_batches_and_replays(lake, settings):
    start_query = partial(stages.follow_cleaning, lake.raw, lake.processed)
    land(lake, document(SUMMER_DAY, [0, 1], co=-1))
    catch_up(start_query, settings, replayed=True)
    land(lake, document(SUMMER_DAY, [1, 2], co=-2))
    land(lake, document(SUMMER_DAY, [2, 3]))
    catch_up(start_query, replace(settings, max_bytes_per_trigger=1))
    assert lake.processed.read([SUMMER_DAY]).count() == 4


def test_restored_file_with_old_modification_time_is_not_skipped(lake, settings):
    start_query = partial(stages.follow_cleaning, lake.raw, lake.processed)
    land(lake, document(WINTER_DAY))
    catch_up(start_query, settings)
    land(lake, document(SUMMER_DAY))
    for file in Path(lake.raw.folder.path).glob(f"*{SUMMER_DAY}/part-*"):
        os.utime(file, (10**9, 10**9))
    catch_up(start_query, settings)
    assert lake.processed.read([SUMMER_DAY]).count() == 24


def test_late_older_run_preserves_newer_rows_and_adjacent_batch_rows(lake, settings):
    start_query = partial(
        stages.follow_loading, lake.processed, lake.warehouse, lake.quarantine
    )
    lake.warehouse.restore(
        make_df("warehouse_readings", [reading("2026-01-15 09:00", aqi=1)])
    )
    batches = [
        [make_run_row("2026-01-15 23:00", "a", WINTER_DAY + timedelta(1), aqi=3)],
        [make_run_row("2026-01-15 10:00", "b", aqi=4)],
        [
            make_run_row("2026-01-15 10:00", "a", aqi=2),
            make_run_row("2026-01-15 11:00", lat=None),
        ],
    ]
    for rows in batches:
        lake.processed.append_runs(make_df("processed_readings", rows))
        catch_up(start_query, settings, replayed=rows is batches[-1])
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [3, 4]
    assert collect_sorted_values(lake.quarantine.read(), "reason") == ["no_lat"]


def test_correction_takes_precedence_over_late_arriving_original(lake, settings):
    start_query = partial(
        stages.follow_raw_into_table, lake.raw, lake.warehouse, lake.quarantine
    )
    land(lake, document(SUMMER_DAY, [0], landed=2, aqi=5))
    catch_up(start_query, settings)
    land(
        lake,
        document(SUMMER_DAY, [0, 1], aqi=1),
        document(SUMMER_DAY, [0], (None, None)),
    )
    catch_up(start_query, settings, replayed=True)
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1, 5]
    assert collect_sorted_values(lake.quarantine.read(), "reason") == ["no_lat"]


def test_daily_means_count_corrected_reading_once(spark, lake, settings):
    means = DailyMeans(spark, lake.folder / "means")
    land(lake, document(SUMMER_DAY, [0, 1], aqi=5, pm2_5=10))
    catch_up(partial(means.follow, lake.raw), settings)
    land(lake, document(SUMMER_DAY, [0, 1, 2], landed=2, aqi=1, pm2_5=4))
    catch_up(partial(means.follow, lake.raw), settings, replayed=True)
    assert collect_sorted_values(
        means.read(), "n_readings", "max_aqi", "mean_pm25"
    ) == [(3, 1, 4.0)]


def test_late_reading_updates_only_previous_reading_on_board(spark, lake, settings):
    board = ConditionsBoard(spark, lake.folder / "board")
    land(lake, document(SUMMER_DAY, [1, 9], aqi=1), document(SUMMER_DAY, [10], aqi=9))
    catch_up(partial(board.follow, lake.raw), settings)
    land(lake, document(SUMMER_DAY, [0, 5], landed=2, aqi=4))
    catch_up(partial(board.follow, lake.raw), settings, replayed=True)
    row = board.read().first()
    start = window_start(SUMMER_DAY)
    assert (row.dt - start, row.aqi_category) == (9 * 3600, "Good")
    assert (row.previous_dt - start, row.previous_aqi) == (5 * 3600, 4)


def test_late_reading_merges_two_multi_day_alerts(spark, lake, settings):
    alerts = PoorAirAlerts(spark, lake.folder / "alerts")
    episodes = [
        range(-200, -197),
        range(100),
        range(101, 150),
        [160, 161],
        range(163, 167),
    ]
    land(lake, *[document(SUMMER_DAY, hours, aqi=4) for hours in episodes])
    catch_up(partial(alerts.follow, lake.raw), settings)
    assert collect_sorted_values(alerts.read(), "n_instants") == [3, 4, 49, 100]
    land(lake, document(SUMMER_DAY, [100], aqi=5))
    catch_up(partial(alerts.follow, lake.raw), settings, replayed=True)
    assert collect_sorted_values(alerts.read(), "n_instants", "peak_aqi") == [
        (3, 4),
        (4, 4),
        (150, 5),
    ]


def test_progress_counts_replayed_documents_once_regardless_of_layer_order(
    spark, lake, settings
):
    progress = StageProgress(spark, lake.folder / "progress")
    start_query = partial(progress.follow, lake.raw, lake.processed)
    lake.processed.append_runs(
        make_df("processed_readings", [make_run_row(SUMMER_DAY)])
    )
    catch_up(start_query, settings)
    assert collect_sorted_values(progress.read(), "progress") == ["orphan"]
    land(
        lake,
        document(SUMMER_DAY),
        document(SUMMER_DAY),
        document(SUMMER_DAY, site=(1.0, 1.0)),
    )
    catch_up(start_query, settings, replayed=True)
    assert collect_sorted_values(progress.read(), "progress", "n_documents") == [
        ("cleaned", 2),
        ("waiting", 1),
    ]


def test_hourly_volume_accumulates_across_restarts(spark, lake, settings):
    volumes = LandingVolumes(spark, lake.folder / "volumes")
    land(lake, document(WINTER_DAY))
    catch_up(partial(volumes.follow, lake.raw), settings)
    land(lake, document(SUMMER_DAY, [1]), document(SUMMER_DAY, [], landed=2))
    catch_up(partial(volumes.follow, lake.raw), settings, replayed=True)
    actual = collect_sorted_values(
        volumes.read(), "n_documents", "n_readings", "oldest_batch_day"
    )
    assert actual == [(1, 0, SUMMER_DAY), (2, 25, SUMMER_DAY)]


def test_volumes_count_arbitrarily_late_documents(spark, lake, settings):
    volumes = LandingVolumes(spark, lake.folder / "volumes")
    for landed in (30, 1):
        land(lake, document(SUMMER_DAY, landed=landed))
        catch_up(partial(volumes.follow, lake.raw), settings)
    assert collect_sorted_values(volumes.read(), "n_documents") == [1, 1]


@pytest.mark.parametrize("step", [1, -1])
def test_streaming_day_load_is_independent_of_arrival_order(lake, settings, step):
    start_query = partial(
        stages.follow_days, lake.raw, lake.processed, lake.warehouse, lake.quarantine
    )
    earlier_doc = document(SUMMER_DAY, [1, 25, 26], aqi=1)
    later_doc = document(SUMMER_DAY + timedelta(1), [1, 3], aqi=2)
    for doc in [earlier_doc, later_doc][::step]:
        land(lake, doc)
        catch_up(start_query, settings)
    assert collect_sorted_values(lake.warehouse.read(), "ts_local_str", "aqi") == [
        ("2025-09-05 01:00:00", 1),
        ("2025-09-06 01:00:00", 2),
        ("2025-09-06 02:00:00", 1),
        ("2025-09-06 03:00:00", 2),
    ]


def test_runs_with_schema_drift_replace_day_loaded_by_batch_job(lake, settings):
    start_query = partial(
        stages.follow_loading, lake.processed, lake.warehouse, lake.quarantine
    )
    existing_rows = [
        make_run_row(f"2025-09-05 0{hour}:00", "z", site=(hour, 2.0))
        for hour in (1, 2, 3)
    ]
    lake.warehouse.replace_days(
        make_df("processed_readings", existing_rows), [SUMMER_DAY]
    )
    timestamp = "2025-09-05T01:00:00"
    runs = {
        "a": {
            "no_ugm3": [7],
            "ts_local": [timestamp],
            "lat": [1],
            "lon": [2],
            "unknown": [True],
        },
        "b": {
            "lat": ["5.5", "5,5"],
            "lon": [2.0] * 2,
            "ts_local": [timestamp] * 2,
            "aqi": ["2.5"] * 2,
        },
    }
    for tag, columns in runs.items():
        partition_dir = lake.processed.folder / f"batch_day={SUMMER_DAY}/run_tag={tag}"
        write_file(f"{partition_dir}/rows.parquet", pa.table(columns))
        catch_up(start_query, settings, replayed=tag == "b")
    actual = collect_sorted_values(lake.warehouse.read(), "lat", "no_ugm3", "aqi")
    assert actual == [(1, 7, None), (5.5, None, 3)]
    assert collect_sorted_values(lake.quarantine.read(), "lat", "ts_local") == [
        ("5,5", timestamp)
    ]


@pytest.mark.parametrize("stream", ["merge", "load", "means", "alerts"])
def test_late_reading_rewrites_only_its_own_bucket(spark, lake, settings, stream):
    warehouse_dir = lake.folder / "warehouse"
    targets = (lake.warehouse, lake.quarantine)
    start_query = {
        "merge": partial(stages.follow_raw_into_table, lake.raw, *targets),
        "load": partial(stages.follow_loading, lake.processed, *targets),
        "means": partial(DailyMeans(spark, warehouse_dir).follow, lake.raw),
        "alerts": partial(PoorAirAlerts(spark, warehouse_dir).follow, lake.raw),
    }[stream]

    def ingest_and_list_files(sites: list[tuple], hours: list[int]) -> set[Path]:
        if stream == "load":
            rows = [
                make_run_row(f"{SUMMER_DAY} {h}:00", site=site)
                for site in sites
                for h in hours
            ]
            lake.processed.append_runs(make_df("processed_readings", rows))
        else:
            land(lake, *[document(SUMMER_DAY, hours, site, aqi=5) for site in sites])
        catch_up(start_query, settings)
        return list_data_files(warehouse_dir)

    files_before = ingest_and_list_files(
        [(float(n), 30.0) for n in range(12)], [10, 11, 12]
    )
    files_after = ingest_and_list_files([(3.0, 30.0)], [13])
    assert len({file.parent.name for file in files_before}) > 4
    assert len({file.parent.name for file in files_before ^ files_after}) == 1


def test_cleaning_filters_existing_rows_to_incoming_sites():
    sites = [(1.0, 1.0), (None, 1.0), (2.0, 2.0)]
    existing_df = make_df(
        "warehouse_readings", [reading(SUMMER_DAY, site) for site in sites]
    )
    filtered_df = stages.filter_to_incoming_sites(
        existing_df, existing_df.filter("lon = 1")
    )
    assert collect_sorted_values(filtered_df, "lat", "lon") == sites[:2]
