"""Tests for the raw and processed layers. The corrupt files used here are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from hazeline.plans.clean import clean_days
from hazeline.plans.upkeep import compact_days
from hazeline.sources.raw import RawLayer
from hazeline.sources.table import ParquetTable
from tests.builders import (
    SUMMER_DAY,
    list_data_files,
    document,
    make_df,
    make_run_row,
    collect_sorted_values,
)

DAYS = [SUMMER_DAY + timedelta(n) for n in range(5)]
API_RESPONSE = {
    "coord": {"lat": 1, "lon": 2},
    "list": [{"dt": 1757019600, "main": {"aqi": 3}}],
}


def write_file(path: str, content: str | bytes | pa.Table) -> Path:
    file = Path(path)
    file.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, pa.Table):
        parquet.write_table(content, file)
    else:
        file.write_bytes(content.encode() if isinstance(content, str) else content)
    return file


def test_same_run_tag_overwrites_and_new_run_tag_appends(lake):
    for tag, n_hours in (("a", 3), ("a", 2), ("b", 1)):
        lake.raw.write_documents(
            make_df("raw_documents", [document(SUMMER_DAY, range(n_hours))])
        )
        clean_days([SUMMER_DAY], tag, lake.raw, lake.processed)

    assert collect_sorted_values(lake.processed.read([SUMMER_DAY]), "run_tag") == [
        "a",
        "a",
        "b",
    ]
    footers = map(parquet.read_metadata, list_data_files(lake.processed.folder.path))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_rerun_without_readings_writes_readable_empty_run(lake):
    for hours in (range(3), []):
        lake.raw.write_documents(
            make_df("raw_documents", [document(SUMMER_DAY, hours)])
        )
        clean_days([SUMMER_DAY], "a", lake.raw, lake.processed)
    assert collect_sorted_values(lake.processed.readiness([SUMMER_DAY])) == [
        (SUMMER_DAY, 1, 0, 0, True)
    ]


def test_malformed_json_fails_clean_stage_without_overwriting_output(lake):
    write_file(lake.raw.folder / "2025-09-05/answer.json", json.dumps(API_RESPONSE))
    clean_days([SUMMER_DAY], "a", lake.raw, lake.processed)
    write_file(
        lake.raw.folder / "2025-09-05/cut-off.json", json.dumps(API_RESPONSE)[:-3]
    )

    with pytest.raises(Exception, match="malformed JSON document in .*cut-off.json"):
        clean_days([SUMMER_DAY], "a", lake.raw, lake.processed)
    assert collect_sorted_values(lake.processed.read([SUMMER_DAY]), "aqi") == [3]


def test_rejects_path_traversal_in_run_tag(lake):
    with pytest.raises(ValueError, match="run tag"):
        lake.processed.write_run(
            make_df("processed_readings", []), "../other", [SUMMER_DAY]
        )


def test_pretty_printed_response_is_read_as_one_document(spark, tmp_path):
    write_file(f"{tmp_path}/2025-09-05/answer.json", json.dumps(API_RESPONSE, indent=2))
    docs_df = RawLayer(spark, str(tmp_path), whole_files=True).read([SUMMER_DAY])
    assert collect_sorted_values(docs_df, "coord.lat", "list.dt") == [
        (1.0, [1757019600])
    ]


def test_reads_standalone_files_with_schema_drift_alongside_run_directories(lake):
    timestamp = datetime(2026, 3, 8, 2, 30)
    runs = {
        "1": {"no_ugm3": [1], "ts_local": [timestamp], "unknown": [True]},
        "2": {"TS_LOCAL": [str(timestamp)], "no_ugm3": [2.5], "aqi": [2.7]},
        "3": {"no_ugm3": ["n/a"], "aqi": ["4"]},
    }
    for tag, columns in runs.items():
        write_file(
            lake.processed.folder / f"2025-09-05/data_{tag}.parquet", pa.table(columns)
        )
    lake.processed.append_runs(
        make_df("processed_readings", [make_run_row(timestamp, "4", SUMMER_DAY)])
    )

    actual = collect_sorted_values(
        lake.processed.read([SUMMER_DAY]), "run_tag", "ts_local", "no_ugm3", "aqi"
    )
    assert actual == [
        ("1", timestamp, 1.0, None),
        ("2", timestamp, 2.5, 3),
        ("3", None, None, 4),
        ("4", timestamp, None, 2),
    ]
    with pytest.raises(ValueError, match="another writer"):
        compact_days([SUMMER_DAY], lake.processed)


def test_processed_readiness_distinguishes_empty_from_corrupt_files(lake):
    table = pa.table({"aqi": range(300_000)})
    parquet_bytes = write_file(
        lake.processed.folder / f"{DAYS[0]}/data_a.parquet", table
    ).read_bytes()
    write_file(lake.processed.folder / f"{DAYS[1]}/data_a.parquet", table[:0])
    large_footer_table = table[:0].replace_schema_metadata({"note": "x" * 10**6})
    write_file(lake.processed.folder / f"{DAYS[1]}/data_b.parquet", large_footer_table)
    write_file(lake.processed.folder / f"{DAYS[2]}/data_a.parquet", table[:2])
    write_file(lake.processed.folder / f"{DAYS[2]}/data_b.parquet", parquet_bytes[:-9])
    write_file(lake.processed.folder / f"{DAYS[3]}/data_a.parquet", b"")

    assert collect_sorted_values(lake.processed.readiness(DAYS)) == [
        (DAYS[0], 1, 0, 300_000, True),
        (DAYS[1], 2, 0, 0, True),
        (DAYS[2], 2, 1, 2, False),
        (DAYS[3], 1, 1, 0, False),
        (DAYS[4], 0, 0, 0, False),
    ]


def test_compacted_day_has_one_file_and_supports_reruns(lake):
    rows = [
        make_run_row("2025-09-05 01:00", "a"),
        make_run_row("2025-09-05 02:00", "a", aqi=1),
    ]
    rows += [make_run_row("2025-09-05 01:00", "b", aqi=3)] * 2 + [
        make_run_row("2025-09-06 01:00")
    ]
    lake.processed.append_runs(make_df("processed_readings", rows))
    other_day_files = list_data_files(lake.processed.folder.path, "*-06/*")

    for _ in range(2):
        compact_days([SUMMER_DAY], lake.processed)
        compacted_df = lake.processed.read([SUMMER_DAY])
        assert collect_sorted_values(compacted_df, "run_tag", "aqi") == [
            ("a", 1),
            ("b", 3),
        ]
    assert len(list_data_files(lake.processed.folder.path) - other_day_files) == 1
    assert other_day_files < list_data_files(lake.processed.folder.path)

    rerun_df = make_df("processed_readings", [make_run_row("2025-09-05 09:00", aqi=5)])
    lake.processed.write_run(rerun_df, "a", [SUMMER_DAY])
    assert collect_sorted_values(
        lake.processed.read([SUMMER_DAY]), "run_tag", "aqi"
    ) == [("a", 5), ("b", 3)]
    assert lake.processed.readiness([SUMMER_DAY]).first().ready


def test_day_is_not_ready_until_interrupted_compaction_completes(lake, monkeypatch):
    lake.processed.append_runs(
        make_df("processed_readings", [make_run_row(SUMMER_DAY)] * 2)
    )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(ParquetTable, "overwrite", simulate_crash)
        compact_days([SUMMER_DAY], lake.processed)
    assert not lake.processed.readiness([SUMMER_DAY]).first().ready

    compact_days([SUMMER_DAY], lake.processed)
    assert collect_sorted_values(
        lake.processed.readiness([SUMMER_DAY]), "n_rows", "ready"
    ) == [(1, True)]


def test_large_day_compacts_to_one_file_regardless_of_date_range(
    spark, lake, many_tasks
):
    readings_df = spark.range(40_000).selectExpr(
        f"DATE '{SUMMER_DAY}' AS batch_day",
        "'a' AS run_tag",
        "double(id) AS lat",
        "1D AS lon",
    )
    lake.processed.append_runs(readings_df)
    for days in (DAYS[:1], DAYS):
        compact_days(days, lake.processed)
        assert len(list_data_files(lake.processed.folder.path)) == 1
    assert lake.processed.read(DAYS).count() == 40_000


def test_raw_readiness_counts_total_and_corrupt_documents(lake):
    write_file(
        lake.raw.folder / f"{DAYS[0]}/a.json", f"{json.dumps(API_RESPONSE)}\n{{}}"
    )
    write_file(lake.raw.folder / f"{DAYS[1]}/a.json", '{}\n[]\n{} {}\n{"list": [')
    write_file(lake.raw.folder / f"{DAYS[2]}/a.json", "")
    assert collect_sorted_values(lake.raw.readiness(DAYS[:4])) == [
        (DAYS[0], 2, 0, True),
        (DAYS[1], 4, 3, False),
        (DAYS[2], 0, 0, False),
        (DAYS[3], 0, 0, False),
    ]
