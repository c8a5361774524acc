"""Reference implementations of the operators in DuckDB SQL, used to verify them independently.

Lower-case helpers and ``..._ROWS`` are building blocks; each ``..._SQL`` defines one query's
expected result over views named after the snapshot tables.
"""

from collections.abc import Iterable

from hazeline.schema import COMPONENTS, POLLUTANTS, READING_COLUMNS


def expand_template(
    template: str, names: Iterable[str] = POLLUTANTS, separator: str = ", "
) -> str:
    """Render the template for each name, substituting it for every ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def unix_to_kyiv_time(seconds: str) -> str:
    """Build SQL that converts a Unix timestamp to Kyiv local time, as stored in the table."""
    return f"timezone('Europe/Kyiv', to_timestamp({seconds}))"


def kyiv_time_to_unix(local_time: str) -> str:
    """Build SQL that converts an unambiguous Kyiv local time to a Unix timestamp."""
    return f"CAST(epoch(timezone('Europe/Kyiv', CAST({local_time} AS TIMESTAMP))) AS BIGINT)"


def parse_timestamp(text: str, separators: str = " ") -> str:
    """Build SQL that parses a full date and time string, returning null if it is invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d[{separators}]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def number(text: str) -> str:
    """Build SQL that parses a decimal string as a double, returning null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    trimmed = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def valid_or_null(amount: str) -> str:
    """Build SQL that returns ``amount`` if it is finite and non-negative, otherwise null."""
    return f"CASE WHEN isfinite({amount}) AND {amount} >= 0 THEN {amount} END"


def extract_json_number(json_expr: str, path: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that extracts a JSON number as ``sql_type``, returning null on a type mismatch."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    cast_expr = f"TRY_CAST(json_extract_string({json_expr}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ({json_types}) THEN {cast_expr} END"


def clean_readings_sql(readings: str) -> str:
    """Build a query that cleans flattened readings and adds local time and string columns."""
    return f"""
    SELECT *, strftime(ts_local, '%Y-%m-%d') AS day_local,
           strftime(ts_local, '%Y-%m-%d %H:%M:%S') AS ts_local_str, {LABEL} AS aqi_category
    FROM (SELECT * REPLACE ({VALID_AQI} AS aqi, {expand_template("CASE WHEN NOT # < 0 THEN # END AS #")}),
                 {unix_to_kyiv_time("dt")} AS ts_local
          FROM ({readings}))"""


def repair_timestamps_sql(runs: str) -> str:
    """Build a query that fills each null time column of typed rows from the others."""
    return f"""
    SELECT * REPLACE (
        coalesce(day_local, strftime(ts_local, '%Y-%m-%d')) AS day_local,
        coalesce(ts_local_str, strftime(ts_local, '%Y-%m-%d %H:%M:%S')) AS ts_local_str)
    FROM (SELECT * REPLACE ({READING_TIME} AS ts_local, TRY_CAST(aqi AS INTEGER) AS aqi)
          FROM ({runs}))"""


def explode_responses_sql(responses: str) -> str:
    """Build a query that explodes well-formed bodies into one flat reading per list element."""
    pollutant_cols = ", ".join(
        f"{extract_json_number('element', f'$.components.{field}')} AS {name}"
        for field, name in COMPONENTS.items()
    )
    return f"""
    SELECT * EXCLUDE (element), {extract_json_number("element", "$.dt", "BIGINT")} AS dt,
           {extract_json_number("element", "$.main.aqi", "BIGINT")} AS aqi, {pollutant_cols}
    FROM (SELECT * EXCLUDE (items), unnest(items) AS element,
                 CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no
          FROM (SELECT * EXCLUDE (body), {extract_json_number("body", "$.coord.lat")} AS lat,
                       {extract_json_number("body", "$.coord.lon")} AS lon,
                       json_extract(body, '$.list[*]') AS items
                FROM ({responses})))"""


COLUMNS = ", ".join(READING_COLUMNS)
AMOUNTS = expand_template("#")
VALID_AQI = "CASE WHEN aqi BETWEEN 1 AND 5 THEN aqi END"
LABEL = f"['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][{VALID_AQI}]"
HAS_VALID_COORDS = "abs(lat) <= 90 AND abs(lon) <= 180"
READING_TIME = f"coalesce(ts_local, {parse_timestamp('ts_local_str')})"
HAS_KEY = "ts_local IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
IS_OBJECT = (
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
)
REQUEST_DAY = "CAST(make_timestamp((start_ts + 10800) * 1000000) AS DATE)"
ORDER_BY_VALUES = f"aqi NULLS LAST, {expand_template('# NULLS LAST')}"
NEWEST_FIRST = (
    "batch_day DESC, run_tag DESC, day_local NULLS LAST, ts_local_str NULLS LAST,"
    f" aqi NULLS LAST, aqi_category NULLS LAST, {expand_template('# NULLS LAST')}"
)
REJECTION_REASON = """CASE
    WHEN ts_local IS NULL THEN 'no_time' WHEN lat IS NULL THEN 'no_lat'
    WHEN lon IS NULL THEN 'no_lon' WHEN length(day_local) > 10 THEN 'day_too_long'
    WHEN length(ts_local_str) > 19 THEN 'time_too_long'
    WHEN length(aqi_category) > 16 THEN 'category_too_long' END"""

YEAR_ROWS = (
    "SELECT DATE '2025-09-05' + CAST(n AS INTEGER) AS batch_day FROM range(365) AS t(n)"
)

FLAT_READINGS_SQL = f"""
SELECT batch_day, landed_at, item_no, coord.lat AS lat, coord.lon AS lon, e.dt AS dt,
       e.main.aqi AS aqi,
       {", ".join(f'e.components."{field}" AS {name}' for field, name in COMPONENTS.items())}
FROM (SELECT batch_day, landed_at, coord, unnest(list) AS e,
             CAST(generate_subscripts(list, 1) AS INTEGER) AS item_no
      FROM raw_documents)"""

CLEAN_ROWS = clean_readings_sql(FLAT_READINGS_SQL)
KEYED_ROWS = f"SELECT * FROM ({CLEAN_ROWS}) WHERE {HAS_KEY}"
PREPARED_RUNS_SQL = repair_timestamps_sql("SELECT * FROM processed_readings")

DEDUPLICATED_ROWS = f"""
SELECT {COLUMNS} FROM ({PREPARED_RUNS_SQL}) WHERE {REJECTION_REASON} IS NULL
QUALIFY row_number() OVER (PARTITION BY ts_local, lat, lon ORDER BY {NEWEST_FIRST}) = 1"""

CAST_DRIFTED_SQL = f"""
SELECT batch_day, run_tag, day_local, ts_local_str,
       {parse_timestamp("trim(ts_local, ' ')", " T")} AS ts_local,
       {number("lat")} AS lat, {number("lon")} AS lon,
       TRY_CAST(round({number("aqi")}) AS INTEGER) AS aqi, aqi_category,
       {expand_template(number("#") + " AS #")}
FROM drifted_readings"""

LOCAL_READINGS_SQL = CLEAN_ROWS

DISTINCT_READINGS_SQL = f"SELECT DISTINCT batch_day, {COLUMNS} FROM ({CLEAN_ROWS})"

RANKED_RUNS_SQL = f"""
SELECT *,
       row_number() OVER (PARTITION BY batch_day, ts_local, lat, lon ORDER BY {NEWEST_FIRST})
           AS place
FROM ({PREPARED_RUNS_SQL})"""

FIRST_RANKED_SQL = f"SELECT * EXCLUDE (place) FROM ({RANKED_RUNS_SQL}) WHERE place = 1"

REQUEST_PLAN_SQL = f"""
SELECT lat, lon, batch_day, CAST(epoch(batch_day) AS BIGINT) - 10800 AS start_ts,
       start_ts + 86399 AS end_ts, {kyiv_time_to_unix("batch_day")} AS local_start_ts,
       {kyiv_time_to_unix("batch_day + 1")} - 1 AS local_end_ts, 'raw/' || batch_day AS raw_folder,
       concat('lat=', lat, '&lon=', lon, '&start=', start_ts, '&end=', end_ts) AS request
FROM (SELECT lat, lon, DATE '2025-09-05' + CAST(unnest(range(365)) AS INTEGER) AS batch_day
      FROM (SELECT DISTINCT lat, lon FROM locations WHERE {HAS_VALID_COORDS}))"""

_OK_RESPONSE_ROWS = (
    "SELECT response_id, body FROM api_responses WHERE http_status = 200"
)

SCANNED_RESPONSES_SQL = f"""
WITH well_formed AS MATERIALIZED ({_OK_RESPONSE_ROWS} AND {IS_OBJECT})
SELECT response_id, item_no, false AS corrupt, lat, lon, dt, aqi, {AMOUNTS}
FROM ({explode_responses_sql("FROM well_formed")})
UNION ALL BY NAME
SELECT response_id, 0 AS item_no, true AS corrupt FROM ({_OK_RESPONSE_ROWS} AND NOT {IS_OBJECT})"""

SITE_ZONE_READINGS_SQL = f"""
WITH zones AS (
    SELECT lat, lon, time_zone AS listed FROM locations
    QUALIFY location_id = min(location_id) OVER (PARTITION BY lat, lon)
        AND listed IN (SELECT name FROM pg_timezone_names())),
readings AS (
    SELECT * EXCLUDE (ts_local, day_local) FROM ({KEYED_ROWS})
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon, dt ORDER BY landed_at DESC, {ORDER_BY_VALUES}) = 1)
SELECT lat, lon, dt, coalesce(listed, 'Europe/Kyiv') AS time_zone,
       timezone(time_zone, to_timestamp(dt)) AS ts_local,
       strftime(ts_local, '%Y-%m-%d') AS day_local,
       CAST((epoch(ts_local) - dt) / 60 AS INTEGER) AS offset_minutes,
       CAST(aqi AS INTEGER) AS aqi, {AMOUNTS}
FROM readings LEFT JOIN zones USING (lat, lon)"""
