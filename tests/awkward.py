"""A small snapshot of edge-case rows. All values and corrupt payloads are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.schema import COMPONENTS, POLLUTANTS
from hazeline.sources.snapshot import RECORDED_DAYS, TABLES
from tests.builders import window_start

BUSY_SITE = (50.45, 30.52)
SITES = [
    BUSY_SITE,
    (50.4504, 30.5203),
    (-33.9, -70.6),
    (0.0, 0.0),
    (89.999, 10.0),
    (8.0, 179.999),
]
EDGE_CASE_SITES = [
    (8.0, -179.999),
    (90.0, -120.0),
    (91.0, 0.0),
    (math.nan, 5.0),
    (5.0, math.inf),
]
NULL_COORDINATE_SITES = [(None, 30.52), (50.45, None)]

AUTUMN = date(2025, 10, 26)
SPRING = date(2026, 3, 29)
SPRING_ELSEWHERE = date(2026, 3, 8)
RUN_TAGS = [
    "20251026T030000",
    "20251101T000000",
    "",
    "007",
    "a/b=c %41",
    "später",
    "*",
    "null",
]

EDGE_CASE_CONCENTRATIONS = [
    None,
    0.0,
    -0.0,
    -9999.0,
    -0.01,
    math.nan,
    math.inf,
    -math.inf,
    1e9,
]
INVALID_AQI_LEVELS = [None, -1, 0, 6, 9]
LABELS = [None, "", "Good", " fair ", "Помірний", "x" * 16, "\U0001f32b" * 16]
NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "1",
    " 2.5 ",
    "-3.5",
    "+.5",
    "4.",
    "1e2",
    "1E-2",
    "2147483647.5",
]
NUMERIC_STRINGS += [
    "n/a",
    "12,5",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1_0",
    "1\n",
    "\t1",
    "٣",
    "1e",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2025",
    "2025-02-30 00:00:00",
    "2025-10-26 24:00:00",
    "26.10.2025 03:00",
]
TIMESTAMP_STRINGS += [
    "2025-10-26 3:00:00",
    "2025-10-26 03:00:00.5",
    "2025-10-26 03:00:60",
]

CORRUPT_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"list": [',
    "[]",
    "[{}]",
    "null",
    "7",
    "{} {}",
]
CORRUPT_BODIES += [
    "{},{}",
    "{} x",
    "{'list': []}",
    '{"a": 01}',
    '{"a": "x\ny"}',
    "{list: []}",
]
IRREGULAR_BODIES = [
    "{}",
    ' {\r\n"list": null } \n',
    '{"list": "n/a", "coord": 5}',
    '{"list": {"dt": 1}, "Coord": {"lat": 1, "lon": 2}}',
    '{"extra": [[1, {"deep": true}], [], "}"], "list": []}',
    """{"coord": {"lat": 3, "lon": 3},
        "list": [{"dt": 1761426000, "components": {"co": "NaN", "no": "n/a", "o3": 1}}]}""",
]
MISTYPED_BODY = """{"list": [null, 5, "x", [1], {"dt": 1761426000.5, "main": {"aqi": 2.0}},
    {"dt": "1761426000", "main": "n/a", "components": {"co": "1.5", "no": 2, "o3": "NaN"}},
    {"components": {"co": {"v": 1}, "no": [3], "no2": true, "so2": 1e2, "nh3": "Infinity"},
     "dt": 99999999999999999999, "main": {"aqi": 3}},
    {"components": [], "main": {"AQI": 1}, "dt": 1761426000}],
    "coord": {"lon": "east", "lat": 50}}"""


def write_snapshot(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write every snapshot table as Parquet. Tables that are not provided are written empty."""
    for name, schema_def in TABLES.items():
        schema = (
            DataType.fromDDL(schema_def) if isinstance(schema_def, str) else schema_def
        )
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        parquet.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every snapshot table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {name: list(getattr(generator, name)()) for name in TABLES}


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def amount(self) -> float | None:
        return self.mostly(
            round(self.lognormvariate(3, 1), 2), EDGE_CASE_CONCENTRATIONS, 0.1
        )

    def level(self) -> int | None:
        return self.mostly(self.choice([1, 2, 3, 4, 4, 4, 5, 5]), INVALID_AQI_LEVELS)

    def elements(self, day: date, finite: bool = False) -> list[dict]:
        def make_element(hour: int) -> dict:
            components = {name: self.amount() for name in COMPONENTS}
            if finite:
                components = {
                    name: v for name, v in components.items() if math.isfinite(v or 0)
                }
            return {
                "dt": window_start(day) + 3600 * hour + self.mostly(0, [1, 1800]),
                "main": self.mostly(
                    {"aqi": self.level()}, [None, {"aqi": 2**40}], 0.05
                ),
                "components": self.mostly(components, [None], 0.05),
            }

        elements = [make_element(hour) for hour in self.sample(range(-2, 27), 22)]
        return elements + self.sample(elements, 2)

    def reading(self, site: tuple, ts: datetime) -> dict:
        ts_str = str(ts)[:19]
        prev_day = str(ts.date() - timedelta(1))
        return {
            "day_local": self.mostly(
                ts_str[:10], [None, prev_day, "", "2025-1-2", "0000-01-01"], 0.05
            ),
            "ts_local_str": self.mostly(
                ts_str, [None, "", f"{prev_day} 00:00:00"], 0.05
            ),
            "ts_local": ts,
            "lat": site[0],
            "lon": site[1],
            "aqi": self.level(),
            "aqi_category": self.choice(LABELS),
            **{name: self.amount() for name in POLLUTANTS},
        }

    def locations(self):
        chain = [(50.46 + 0.004 * step, 30.52) for step in range(6)]
        points = (
            SITES
            + EDGE_CASE_SITES
            + NULL_COORDINATE_SITES
            + chain
            + [BUSY_SITE] * 3
            + [(-0.0, 0.0)]
        )
        time_zones = [
            None,
            "",
            "Asia/Kathmandu",
            "US/Eastern",
            "Europe/Kiev",
            "europe/kyiv",
            "+03:00",
        ]
        names = [None, "", " ", " Örby", "ÖRBY ", "Київ", "unknown"]
        for location_id, (lat, lon) in zip(
            self.sample(range(-50, 50), len(points)), points
        ):
            address = {"town": self.choice(names), "province": self.choice(names)}
            yield dict(
                address,
                location_id=location_id,
                lat=lat,
                lon=lon,
                time_zone=self.choice(time_zones),
            )

    def api_responses(self):
        points = {(row["lat"], row["lon"]) for row in self.locations()} - {
            *NULL_COORDINATE_SITES
        }
        days = [RECORDED_DAYS[0] + timedelta(n) for n in range(-1, 5)]
        response_ids = iter(self.sample(range(10_000), 10_000))
        for day in days:
            for lat, lon in sorted(points, key=str):
                for attempt, status, body in self.exchanges(day, lat, lon):
                    start = window_start(day)
                    yield {
                        **dict(
                            response_id=next(response_ids),
                            lat=lat,
                            lon=lon,
                            attempt=attempt,
                        ),
                        **dict(
                            start_ts=start,
                            end_ts=start + 86399,
                            http_status=status,
                            body=body,
                        ),
                        "fetched_at": datetime(2025, 11, 1)
                        + timedelta(seconds=self.random()),
                    }

    def exchanges(self, day: date, lat: float, lon: float):
        """Yield (attempt, status, body) for each API call.

        One day has failed requests, and another has readings with no valid time or location.
        """
        yield self.randint(0, 5), self.choice([None, 429, 500]), self.choice(
            ["{}", None]
        )
        yield self.randint(1, 4), 200, self.choice(CORRUPT_BODIES)
        for _ in range(self.randint(0 if day.day == 24 else 1, 2)):
            document = {
                "list": self.elements(day, finite=True)[-8:],
                "coord": {"lat": 1, "lon": 2},
            }
            if math.isfinite(lat + lon):
                document["coord"] = {"lat": lat, "lon": lon}
            irregular_bodies = IRREGULAR_BODIES + [MISTYPED_BODY] * 20 * (day.day == 23)
            body = json.dumps(document, indent=self.choice([None, 1]))
            yield self.randint(1, 4), 200, self.mostly(body, irregular_bodies, 0.3)

    def raw_documents(self):
        """Yield raw documents.

        One day has only empty documents, and another has readings with no valid time or location.
        """
        for day in (AUTUMN, AUTUMN + timedelta(1), SPRING_ELSEWHERE, SPRING):
            due_at = datetime(day.year, day.month, day.day, 3) + timedelta(1)
            landing_times = [
                due_at + timedelta(seconds=s)
                for s in (-0.5, 60, 21600.5, 21601, 400_000)
            ]
            for lat, lon in (
                SITES + EDGE_CASE_SITES[2:] + [BUSY_SITE, (-0.0, 0.0)]
            ) * 2:
                document = {"batch_day": day, "landed_at": self.choice(landing_times)}
                document["coord"] = {"lat": lat, "lon": lon}
                document["list"] = self.mostly(self.elements(day), [None, []])
                yield from [document] * self.mostly(1, [2])
        yield {**document, "coord": None, "list": self.elements(SPRING)}
        yield {
            **document,
            "coord": {"lat": None, "lon": 1.0},
            "list": self.elements(SPRING),
        }
        yield {
            **document,
            "list": [None, {"main": {"aqi": 4}}, {"dt": 0}, {"dt": 4102358399}],
        }
        yield {**document, "batch_day": AUTUMN + timedelta(2), "list": []}

    def run_rows(self, day: date, run_tag: str):
        start = datetime(day.year, day.month, day.day)
        for _ in range(40):
            site = self.mostly(
                self.choice(SITES[:3]), EDGE_CASE_SITES + [(-0.0, 0.0), (0.0, 0.0)]
            )
            ts = start + timedelta(hours=self.choice([-1, 0, 2, 3, 22, 23]))
            row = self.reading(
                site, ts + timedelta(seconds=self.mostly(0, [0.25], 0.05))
            )
            if row["ts_local_str"]:
                row["ts_local"] = self.mostly(row["ts_local"], [None])
            yield from [{**row, "batch_day": day, "run_tag": run_tag}] * self.mostly(
                1, [2]
            )

    def processed_readings(self):
        """Yield processed readings. Only the last day has rows that the keyed table rejects."""
        for day in (AUTUMN, AUTUMN + timedelta(1), SPRING_ELSEWHERE, SPRING):
            for run_tag in RUN_TAGS if day == AUTUMN else self.sample(RUN_TAGS, 2):
                for row in self.run_rows(day, run_tag):
                    yield {**row, "aqi": self.mostly(row["aqi"], [2**40], 0.05)}
        violations = [
            {"lat": None},
            {"lon": None},
            {"ts_local": None, "ts_local_str": "2026"},
        ]
        violations += [
            {"aqi_category": "x" * 17},
            {"day_local": " " * 11},
            {"ts_local_str": "9" * 20},
        ]
        yield from [{**row, **violation} for violation in violations * 2]

    def drifted_readings(self):
        """Yield readings with schema drift. Only the last day has rows the keyed table rejects."""
        for day, run_tag in [
            (AUTUMN, RUN_TAGS[1]),
            (AUTUMN, RUN_TAGS[4]),
            (AUTUMN + timedelta(3), ""),
        ]:
            for row in self.run_rows(day, run_tag):
                ts_str = str(row["ts_local"] or datetime(2026, 3, 8, 2, 30))[:19]
                overrides = {
                    name: self.choice(NUMERIC_STRINGS)
                    for name in ("aqi", *POLLUTANTS[:5])
                }
                overrides |= {
                    "pm25_ugm3": "1.5e1",
                    "pm10_ugm3": " -7",
                    "nh3_ugm3": None,
                }
                overrides |= {"lat": " 50.45", "lon": self.choice(["3.052e1", "31"])}
                overrides["ts_local"] = self.choice(
                    [ts_str, f" {ts_str.replace(' ', 'T')} "]
                )
                if day != AUTUMN:
                    overrides |= {
                        name: self.mostly("1", NUMERIC_STRINGS, 0.3)
                        for name in ("lat", "lon")
                    }
                    overrides["ts_local"] = self.mostly(ts_str, TIMESTAMP_STRINGS, 0.6)
                    overrides["ts_local_str"] = self.mostly(
                        ts_str, TIMESTAMP_STRINGS, 0.6
                    )
                yield {**row, **overrides, "source_note": self.choice(LABELS)}

    def warehouse_readings(self):
        series_specs = [
            (site, AUTUMN - timedelta(5), 12 * 24, 3600) for site in SITES[1:3]
        ]
        series_specs += [
            (site, AUTUMN, 30, 3600) for site in SITES[3:] + EDGE_CASE_SITES
        ]
        series_specs += [((20.1, 20.0 + n / 9), AUTUMN, 112, 3600) for n in range(4)]
        series_specs += [(BUSY_SITE, AUTUMN, 400, 450.25)]
        for day in (SPRING, SPRING_ELSEWHERE):
            series_specs += [(site, day, 30, 1800) for site in SITES[:2]]
        series_specs += [((1.0, 1.0), date(1970, 1, 2), 3, 3600)]
        series_specs += [((2.0, 2.0), date(2099, 12, 30), 3, 60)]
        for site, day, count, interval_seconds in series_specs:
            start = datetime(day.year, day.month, day.day)
            for step in range(count):
                if self.random() > 0.08 and not 100 < step < 108:
                    row = self.reading(
                        site, start + timedelta(seconds=step * interval_seconds)
                    )
                    is_flatline = 18 < step < 29 or 140 < step < 220
                    yield (
                        {**row, "so2_ugm3": 7.5, "nh3_ugm3": 0.0}
                        if is_flatline
                        else row
                    )

    def run_log(self):
        """Yield run log entries.

        One day's latest load succeeded, and another day's failed after an earlier success.
        """
        rows = [
            ("load", SPRING_ELSEWHERE, "t", state) for state in ("failed", "success")
        ]
        rows += [("load", AUTUMN, "t", state) for state in ("success", None)]
        rows += [("Load", SPRING, "t", "success"), ("load", SPRING, "t", "Success")]
        for run_tag in RUN_TAGS:
            state = self.choice(["success", "success", "failed", None])
            rows += [("clean", AUTUMN + timedelta(self.randint(0, 4)), run_tag, state)]
        for run_id, row in enumerate(rows):
            fields = zip(
                ("stage", "batch_day", "run_tag", "run_state"), row, strict=True
            )
            yield dict(fields, run_id=run_id, attempt=1)

    def pollutant_bands(self):
        for name in ("pm25_ugm3", "o3_ugm3", "no_ugm3", "PM10_ugm3"):
            for level in {3, *self.sample(range(-1, 8), 3)}:
                lower_bound = self.mostly(8.0 * level, [0.0, 1e3], 0.2)
                yield {"pollutant": name, "aqi_level": level, "lower_ugm3": lower_bound}
