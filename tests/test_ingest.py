import io
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from hazeline.operators.requests import with_request_metadata, plan_requests
from hazeline.plans.clean import clean_days
from hazeline.plans.ingest import ingest
from hazeline.plans.refill import refill_missing_hours
from hazeline.plans.runs import run_all_stages
from hazeline.sources.service import HttpTransport
from tests.builders import (
    SITE,
    SUMMER_DAY,
    WINTER_DAY,
    make_df,
    reading,
    collect_sorted_values,
)

# Dummy API key for these tests.
API_KEY = "made-up/key"
NEXT_DAY = SUMMER_DAY + timedelta(1)


def make_fake_transport(
    log_dir: Path, faults_by_lat: dict[float, list] | None = None, aqi: int = 2
) -> HttpTransport:
    """Build a fake transport that logs each call and injects per-latitude faults before succeeding."""

    def fake_urlopen(url: str, timeout: float):
        params = dict(parse_qsl(urlsplit(url).query))
        lat = float(params["lat"])
        lon = float(params["lon"])
        start = int(params["start"])
        call_log = log_dir / f"calls {lat} {start}"
        with call_log.open("a") as file:
            file.write(".")
        hours = range(start, int(params["end"]), 3600)
        valid_payload = {
            "coord": {"lat": lat, "lon": lon},
            "list": [{"dt": dt, "main": {"aqi": aqi}} for dt in hours],
            "echo": [url, params["appid"]],
        }
        outcomes = [
            *(faults_by_lat or {}).get(lat, []),
            *[json.dumps(valid_payload, indent=1)] * 20,
        ]
        outcome = (
            outcomes[call_log.stat().st_size - 1] if params["appid"] == API_KEY else 401
        )
        if outcome is None:
            raise TimeoutError(url)
        if isinstance(outcome, int):
            raise HTTPError(url, outcome, url, None, None)
        response = io.BytesIO(outcome.encode())
        response.status = 200
        return response

    return HttpTransport(
        "https://service.invalid/history", API_KEY, connections=2, opener=fake_urlopen
    )


def make_sites_df(*latitudes: float):
    return make_df("lat DOUBLE, lon DOUBLE", [(lat, 30.0) for lat in latitudes])


def test_retries_only_failed_requests(lake, tmp_path):
    transport = make_fake_transport(tmp_path, {1.0: [429, None, '{"list": [']})
    result_df = ingest(
        make_sites_df(1, 2, 2, 95), SUMMER_DAY, SUMMER_DAY, lake.raw, transport
    )
    assert collect_sorted_values(result_df, "lat", "attempt", "landed") == [
        (1, 4, True),
        (2, 1, True),
    ]
    assert [call_log.read_text() for call_log in sorted(tmp_path.glob("calls *"))] == [
        "....",
        ".",
    ]

    raw_text = "".join(
        file.read_text() for file in Path(lake.raw.folder.path).glob("*/part-*")
    )
    assert ["echo" in json.loads(line) for line in raw_text.splitlines()] == [
        True,
        True,
    ]
    assert "made-up" not in raw_text + repr(transport)


def test_restart_after_any_stage_is_idempotent(lake, tmp_path):
    request_args = (make_sites_df(1, 2), SUMMER_DAY, SUMMER_DAY)
    transport = make_fake_transport(tmp_path)
    ingest(*request_args, lake.raw, transport)
    clean_days([SUMMER_DAY], "a", lake.raw, lake.processed)
    snapshots = []
    for tag in "ab":
        run_all_stages(*request_args, tag, transport, lake, lake.warehouse)
        snapshots.append(collect_sorted_values(lake.warehouse.read()))
    assert len(snapshots[0]) == 48
    assert snapshots[0] == snapshots[1]


def test_requests_are_rate_limited(tmp_path):
    transport = replace(
        make_fake_transport(tmp_path), connections=1, requests_per_second=5
    )
    responses_df = transport.send(
        plan_requests(make_sites_df(1, 2, 3, 4), SUMMER_DAY, SUMMER_DAY), 1
    )
    fetch_times = collect_sorted_values(responses_df, "fetched_at")
    assert fetch_times[-1] - fetch_times[0] > timedelta(seconds=0.4)


def test_near_zero_coordinate_is_sent_without_scientific_notation():
    requests_df = plan_requests(make_sites_df(0.0005), SUMMER_DAY, SUMMER_DAY)
    request = with_request_metadata(requests_df).first().request
    assert "E" not in request
    assert float(dict(parse_qsl(request))["lat"]) == 0.0005


def test_winter_day_refill_fetches_both_windows_and_preserves_valid_rows(
    lake, tmp_path
):
    existing_rows = [
        reading("2026-01-15 05:00", aqi=1),
        reading("2026-01-15 06:00", aqi=9),
    ]
    lake.warehouse.restore(make_df("warehouse_readings", existing_rows))
    transport = make_fake_transport(tmp_path, aqi=3)

    assert (
        refill_missing_hours(WINTER_DAY, WINTER_DAY, transport, lake.warehouse).count()
        == 23
    )
    assert (
        refill_missing_hours(WINTER_DAY, WINTER_DAY, transport, lake.warehouse).count()
        == 0
    )
    assert collect_sorted_values(lake.warehouse.read(), "aqi") == [1] + [3] * 23
    assert [
        call_log.read_text() for call_log in tmp_path.glob(f"calls {SITE[0]} *")
    ] == [".", "."]


def test_refills_completely_missing_day(lake, tmp_path):
    surrounding_rows = [reading(SUMMER_DAY + timedelta(offset)) for offset in (-3, 3)]
    lake.warehouse.restore(make_df("warehouse_readings", surrounding_rows))
    added_df = refill_missing_hours(
        SUMMER_DAY, SUMMER_DAY, make_fake_transport(tmp_path), lake.warehouse
    )
    assert collect_sorted_values(added_df, "day_local") == [str(SUMMER_DAY)] * 24


def test_batched_requests_are_sent_exactly_once(lake, tmp_path):
    transport = replace(make_fake_transport(tmp_path), wave_requests=2)
    result_df = ingest(
        make_sites_df(1, 2, 3, 4, 5), SUMMER_DAY, SUMMER_DAY, lake.raw, transport
    )
    assert collect_sorted_values(result_df, "lat", "landed") == [
        (lat, True) for lat in range(1, 6)
    ]
    assert [call_log.read_text() for call_log in tmp_path.glob("calls *")] == ["."] * 5
