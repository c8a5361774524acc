import inspect
import json
from datetime import datetime

import pytest

from hazeline.cli.analyses import ANALYSES, RESULT_TIME_COLUMNS
from hazeline.cli.main import EXIT_DAYS_SKIPPED, main
from hazeline.sources.database import SqlTable, embedded_database
from tests.builders import (
    SITE,
    SUMMER_DAY,
    document,
    make_df,
    reading,
    make_run_row,
    collect_sorted_values,
    window_start,
)

DAY_ARGS = ["--day", str(SUMMER_DAY)]


@pytest.fixture
def hazeline(lake, capsys):
    """Provide a CLI runner for the test lake that returns the exit code and per-day statuses."""

    def run_cli(*args) -> tuple[int, list[str]]:
        exit_code = main([*map(str, args), "--lake", lake.folder.path])
        return exit_code, [
            json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


@pytest.fixture
def recorded(tmp_path) -> str:
    body = json.dumps({name: document(SUMMER_DAY)[name] for name in ("coord", "list")})
    start = window_start(SUMMER_DAY)
    response_row = (1, *SITE, start, start + 86399, 1, datetime(2025, 9, 6), 200, body)
    make_df("api_responses", [response_row]).write.parquet(str(tmp_path / "recorded"))
    return str(tmp_path / "recorded")


def test_individual_stages_and_analyses_end_to_end(spark, hazeline, recorded, tmp_path):
    assert hazeline("ready", "raw", *DAY_ARGS) == (EXIT_DAYS_SKIPPED, ["no_input"])
    assert hazeline("ingest", *DAY_ARGS, "--site", *SITE, "--recorded", recorded) == (
        0,
        ["landed"],
    )
    assert hazeline("clean", *DAY_ARGS) == (0, ["cleaned"])
    assert hazeline("ready", "processed", *DAY_ARGS) == (0, ["ready"])
    assert hazeline("load", *DAY_ARGS, "--replace", "keys") == (0, ["loaded"])
    assert hazeline(
        "analyse", "daily_site_summary", *DAY_ARGS, "--output", tmp_path / "out"
    ) == (0, [])
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out")), "n_hours"
    ) == [24]
    assert hazeline("backfill", *DAY_ARGS) == (0, ["done"])
    assert hazeline(
        "analyse", "fetch_reliability", *DAY_ARGS, "--output", tmp_path / "calls"
    ) == (0, [])
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "calls")), "n_first_try"
    ) == [1]


def test_run_with_custom_time_zone_reports_day_without_input(
    lake, hazeline, recorded, tmp_path
):
    (tmp_path / "sites.csv").write_text("town,lon,lat\nA,30.52,50.45\nB,n/a,1\n")
    source_args = [
        "--locations",
        tmp_path / "sites.csv",
        "--recorded",
        recorded,
        "--retry-pause",
        0,
    ]
    result = hazeline(
        "run", *DAY_ARGS, "--last-day", "2025-09-06", "--zone", "UTC", *source_args
    )
    assert result == (EXIT_DAYS_SKIPPED, ["loaded", "no_input"])
    assert collect_sorted_values(lake.warehouse.read(), "ts_local")[0] == datetime(
        2025, 9, 4, 21
    )


def test_jdbc_backfill_is_idempotent(spark, lake, hazeline):
    lake.raw.write_documents(make_df("raw_documents", [document(SUMMER_DAY)]))
    with embedded_database(spark) as url:
        options = [*DAY_ARGS, "--jdbc-url", url, "--replace", "windows"]
        assert hazeline("backfill", *options) == (0, ["loaded"])
        assert hazeline("backfill", *options) == (0, ["done"])
        assert SqlTable(spark, url).read().count() == 24


def test_maintenance_commands(spark, lake, hazeline):
    rows = [
        make_run_row("2025-09-05 01:00"),
        make_run_row("2025-09-05 02:00", aqi_category="x" * 17),
    ]
    lake.processed.append_runs(make_df("processed_readings", rows * 2))
    assert hazeline("compact", *DAY_ARGS) == (0, [])
    assert hazeline("load", *DAY_ARGS, "--replace", "windows") == (0, ["loaded"])
    assert hazeline("salvage", *DAY_ARGS) == hazeline("reclean") == (0, [])
    assert hazeline("summarise", "site_days", *DAY_ARGS) == (0, [])
    assert collect_sorted_values(
        spark.read.parquet(lake.folder / "summaries/site_days"), "n_readings"
    ) == [2]
    with embedded_database(spark) as url:
        assert hazeline("mirror", *DAY_ARGS, "--jdbc-url", url) == (0, [])
        assert collect_sorted_values(SqlTable(spark, url).read(), "aqi_category") == [
            "Fair",
            "Fair",
        ]


def test_stream_tolerates_missing_source_layer_and_resumes(lake, hazeline):
    assert hazeline("follow", "clean") == hazeline("follow", "load") == (0, [])
    lake.processed.append_runs(
        make_df("processed_readings", [make_run_row(SUMMER_DAY)])
    )
    assert hazeline("follow", "load") == (0, [])
    assert lake.warehouse.read().count() == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["ingest", *DAY_ARGS, "--site", *SITE],
        ["clean", *DAY_ARGS, "--last-day", "2020-01-01"],
        ["load", *DAY_ARGS, "--replace", "keys", "--jdbc-url", "jdbc:unused"],
        ["mirror", *DAY_ARGS, "--jdbc-url", "jdbc:unused"],
    ],
)
def test_rejects_invalid_option_combinations(hazeline, arguments):
    with pytest.raises(SystemExit, match="2"):
        hazeline(*arguments)


@pytest.mark.parametrize("name", ANALYSES)
def test_each_analysis_registers_all_required_inputs(name):
    analysis, *inputs = ANALYSES[name]
    parameters = inspect.signature(analysis).parameters.values()
    assert len(inputs) == sum(
        parameter.default is parameter.empty for parameter in parameters
    )


def test_analysis_reads_history_and_reports_only_requested_day(
    spark, lake, hazeline, tmp_path
):
    pm25_by_time = {
        "2025-09-04 23:00": 10.0,
        "2025-09-05 01:00": 20.0,
        "2025-09-09 01:00": 90.0,
    }
    rows = [reading(time, pm25_ugm3=pm25) for time, pm25 in pm25_by_time.items()]
    lake.warehouse.restore(make_df("warehouse_readings", rows))
    for name, column, expected in [
        ("rolling_means", "pm25_24h", [15.0]),
        ("daily_value_drift", "n_baseline", [1]),
        ("reading_gaps", "gap_seconds", [7200, 4 * 86400]),
    ]:
        assert hazeline("analyse", name, *DAY_ARGS, "--output", tmp_path / name) == (
            0,
            [],
        )
        assert (
            collect_sorted_values(spark.read.parquet(str(tmp_path / name)), column)
            == expected
        )


@pytest.mark.parametrize("name", RESULT_TIME_COLUMNS)
def test_each_result_contains_its_time_filter_columns(lake, name):
    analysis, _ = ANALYSES[name]
    assert set(RESULT_TIME_COLUMNS[name]) <= set(
        analysis(lake.warehouse.read_partitioned()).columns
    )


def test_coordinate_with_decimal_comma_is_quarantined_and_salvaged(lake, hazeline):
    base_row = {"batch_day": SUMMER_DAY, "run_tag": "a", "lon": "30.52"}
    lat_by_time = {"2025-09-05 01:00:00": "50.45", "2025-09-05 02:00:00": "50,45"}
    rows = [
        base_row | {"ts_local": time, "lat": lat} for time, lat in lat_by_time.items()
    ]
    lake.processed.append_runs(make_df("drifted_readings", rows))
    assert hazeline("load", *DAY_ARGS, "--replace", "keys") == (0, ["loaded"])
    assert hazeline("salvage", *DAY_ARGS) == (0, [])
    assert collect_sorted_values(lake.warehouse.read(), "lat") == [50.45, 50.45]


def test_withdraw_rolls_back_batch_load(lake, hazeline):
    lake.processed.append_runs(
        make_df("processed_readings", [make_run_row(SUMMER_DAY)])
    )
    assert hazeline("load", *DAY_ARGS, "--replace", "batches") == (0, ["loaded"])
    assert hazeline("withdraw", *DAY_ARGS, "--run-tag", "a") == (0, [])
    assert lake.warehouse.read().isEmpty()
