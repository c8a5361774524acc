import json
import math
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hazeline.functions import clock
from hazeline.functions.casts import tolerant_cast
from hazeline.functions.geo import distance_km
from hazeline.functions.json_text import (
    is_json_object,
    replace_line_breaks,
    append_json_field,
)
from tests.awkward import CORRUPT_BODIES, IRREGULAR_BODIES, TIMESTAMP_STRINGS
from tests.builders import make_df


def evaluate(column_fn, data_type: str, values) -> list:
    df = make_df(f"x {data_type}", zip(values))
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@given(st.lists(st.integers(0, 4_102_444_799), min_size=50))
@example([1761436799, 1761436800, 1761440400, 1774745999, 1774746000, 1772929800])
def test_local_time_conversion_and_formatting_match_zoneinfo(seconds):
    zone = ZoneInfo("Europe/Kyiv")
    local_times = [
        datetime.fromtimestamp(s, zone).replace(tzinfo=None) for s in seconds
    ]
    assert evaluate(clock.local_clock, "BIGINT", seconds) == local_times
    assert evaluate(clock.format_time, "TIMESTAMP_NTZ", local_times) == [
        str(ts) for ts in local_times
    ]
    assert evaluate(clock.format_day, "TIMESTAMP_NTZ", local_times) == [
        str(ts.date()) for ts in local_times
    ]


def test_out_of_range_unix_time_returns_null():
    assert (
        evaluate(clock.local_clock, "BIGINT", [2**63 - 1, -(2**63), None]) == [None] * 3
    )


def test_dst_overlap_resolves_to_earlier_instant_and_dst_gap_is_detected():
    ambiguous = datetime(2025, 10, 26, 3)
    nonexistent = datetime(2026, 3, 29, 3, 30)
    assert evaluate(clock.unix_time, "TIMESTAMP_NTZ", [ambiguous]) == [1761436800]
    assert evaluate(clock.occurs_in, "TIMESTAMP_NTZ", [ambiguous, nonexistent]) == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "day, zone, bounds",
    [
        (date(2025, 9, 5), "+03:00", [1757019600, 1757105999]),
        (date(2024, 1, 15), "+03:00", [1705266000, 1705352399]),
        (date(2024, 1, 15), "Europe/Kyiv", [1705269600, 1705355999]),
        (date(2025, 10, 26), "Europe/Kyiv", [1761426000, 1761515999]),
        (date(2026, 3, 29), "Europe/Kyiv", [1774735200, 1774817999]),
    ],
)
def test_day_bounds(day, zone, bounds):
    assert evaluate(lambda x: F.array(*clock.day_bounds(x, zone)), "DATE", [day]) == [
        bounds
    ]


def test_parse_time_accepts_only_complete_valid_timestamps():
    invalid = [
        *TIMESTAMP_STRINGS,
        "2025-10-26T03:00:00",
        " 2025-10-26 03:00:00",
        "2025-10-26 03:00:00\n",
    ]
    parsed = evaluate(clock.parse_time, "STRING", ["2026-03-08 02:30:00", *invalid])
    assert parsed == [datetime(2026, 3, 8, 2, 30)] + [None] * len(invalid)


@pytest.mark.parametrize(
    "stored, wanted, cases",
    [
        (
            "DOUBLE",
            "INT",
            {2.7: 3, 2.5: 2, 3.5: 4, math.nan: None, math.inf: None, 3e9: None},
        ),
        (
            "STRING",
            "INT",
            {"2.7": 3, "2.5": 3, "-2.5": -3, "3e0": 3, "n/a": None, "1e99": None},
        ),
        ("BIGINT", "INT", {9: 9, 2**31: None}),
        (
            "STRING",
            "DOUBLE",
            {" -1e2 ": -100.0, ".5": 0.5, "12,5": None, "NaN": None, "1d": None},
        ),
        (
            "STRING",
            "TIMESTAMP_NTZ",
            {" 2025-01-02T03:04:05 ": datetime(2025, 1, 2, 3, 4, 5)},
        ),
        ("BIGINT", "TIMESTAMP_NTZ", {1757019600: None}),
        ("DATE", "STRING", {date(2025, 1, 2): "2025-01-02"}),
        (
            "TIMESTAMP",
            "STRING",
            {datetime(2025, 1, 2, tzinfo=timezone.utc): "2025-01-02 00:00:00"},
        ),
    ],
)
def test_tolerant_cast(stored, wanted, cases):
    types = [DataType.fromDDL(name) for name in (stored, wanted)]
    assert evaluate(lambda x: tolerant_cast(x, *types), stored, cases) == list(
        cases.values()
    )


def test_is_json_object_requires_exactly_one_well_formed_object():
    assert evaluate(is_json_object, "STRING", IRREGULAR_BODIES) == [True] * len(
        IRREGULAR_BODIES
    )
    corrupt = [
        *CORRUPT_BODIES,
        '{"a": NaN}',
        '{"a": 1,}',
        "{}]}",
        '{},{"_frame_end":true}]}',
    ]
    assert evaluate(is_json_object, "STRING", corrupt) == [False] * len(corrupt)
    assert not any(
        evaluate(lambda x: is_json_object(replace_line_breaks(x)), "STRING", corrupt)
    )


def test_append_json_field_preserves_existing_fields():
    def append_note(body):
        return replace_line_breaks(append_json_field(body, "note", F.lit("1")))

    json_lines = evaluate(append_note, "STRING", IRREGULAR_BODIES)
    for line, body in zip(json_lines, IRREGULAR_BODIES, strict=True):
        assert json.loads(line) == json.loads(body) | {"note": 1}
        assert len(line.splitlines()) == 1


def test_distance_across_date_line_and_to_antipode():
    pairs = [(0, 179.5, 0, -179.5), (9, 0, -9, 180)]
    points_df = make_df("a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", pairs)
    distances = [row[0] for row in points_df.select(distance_km(*"abcd")).collect()]
    assert distances == pytest.approx([6371 * math.pi / 180, 6371 * math.pi])
