"""Reference queries (DuckDB dialect) that define the expected output of each batch job."""

from hazeline.operators.sql import (
    AMOUNTS,
    CAST_DRIFTED_SQL,
    CLEAN_ROWS,
    COLUMNS,
    DISTINCT_READINGS_SQL,
    HAS_KEY,
    IS_OBJECT,
    LABEL,
    ORDER_BY_VALUES,
    NEWEST_FIRST,
    HAS_VALID_COORDS,
    READING_TIME,
    REJECTION_REASON,
    VALID_AQI,
    DEDUPLICATED_ROWS,
    YEAR_ROWS,
    explode_responses_sql,
    clean_readings_sql,
    expand_template,
    parse_timestamp,
    unix_to_kyiv_time,
    number,
    repair_timestamps_sql,
    valid_or_null,
)
from hazeline.reports.sql import REFETCH_PLAN_SQL
from hazeline.schema import NON_KEY_COLUMNS, READING_COLUMNS

_STORED_COLUMNS = COLUMNS.replace("aqi,", "CAST(aqi AS INTEGER) AS aqi,")
_DIFFERS = expand_template("n.# IS DISTINCT FROM s.#", NON_KEY_COLUMNS, " OR ")

_VALID_RESPONSE_ROWS = f"""
SELECT * FROM api_responses
WHERE attempt BETWEEN 1 AND 4 AND http_status = 200 AND end_ts = start_ts + 86399 AND {IS_OBJECT}
QUALIFY row_number() OVER (PARTITION BY lat, lon, start_ts ORDER BY attempt, response_id) = 1"""

_RESPONSE_CTES = f"""
requests AS (
    SELECT lat, lon, batch_day, CAST(epoch(batch_day) AS BIGINT) - 10800 AS start_ts
    FROM (SELECT lat, lon, DATE '2025-10-23' + CAST(unnest(range(6)) AS INTEGER) AS batch_day
          FROM (SELECT DISTINCT lat, lon FROM locations WHERE {HAS_VALID_COORDS}))),
good AS ({_VALID_RESPONSE_ROWS}),
answers AS MATERIALIZED (
    SELECT batch_day, lat, lon, response_id, attempt, body,
           bool_and(response_id IS NOT NULL) OVER (PARTITION BY batch_day) AS landed
    FROM requests LEFT JOIN good USING (lat, lon, start_ts))"""


def _build_accepted_ctes(runs_sql: str) -> str:
    return f"""
    kept AS (
        SELECT * FROM ({repair_timestamps_sql(runs_sql)})
        QUALIFY row_number() OVER (
            PARTITION BY batch_day, ts_local, lat, lon ORDER BY {NEWEST_FIRST}) = 1),
    accepted AS (SELECT batch_day FROM kept GROUP BY batch_day HAVING count({REJECTION_REASON}) = 0),
    incoming AS (
        SELECT {COLUMNS} FROM kept SEMI JOIN accepted USING (batch_day)
        QUALIFY row_number() OVER (PARTITION BY ts_local, lat, lon ORDER BY batch_day DESC) = 1)"""


_DAYS_REPLACED_ROWS = f"""
SELECT {COLUMNS} FROM incoming
UNION ALL
SELECT {COLUMNS} FROM warehouse_readings
ANTI JOIN incoming USING (ts_local, lat, lon)
ANTI JOIN accepted ON day_local = CAST(batch_day AS VARCHAR)"""

FETCHED_READINGS_SQL = f"""
WITH {_RESPONSE_CTES}
SELECT response_id, item_no, lat, lon, dt, aqi, {AMOUNTS}
FROM ({explode_responses_sql("SELECT response_id, body FROM answers")})"""

INGEST_RECEIPTS_SQL = f"""
WITH {_RESPONSE_CTES}
SELECT batch_day, lat, lon, response_id, attempt, landed,
       CASE WHEN landed THEN CAST(coalesce(json_array_length(body, '$.list'), 0) AS BIGINT) END
           AS n_readings
FROM answers"""

CLEAN_READINGS_SQL = DISTINCT_READINGS_SQL

LOADED_TABLE_SQL = f"""
WITH {_build_accepted_ctes(f"SELECT * FROM processed_readings UNION ALL BY NAME {CAST_DRIFTED_SQL}")}
{_DAYS_REPLACED_ROWS}"""

LOADED_DATABASE_SQL = f"WITH {_build_accepted_ctes('SELECT * FROM processed_readings')} SELECT * FROM incoming"

FETCHED_TABLE_SQL = f"""
WITH {_RESPONSE_CTES},
readings AS ({clean_readings_sql(explode_responses_sql("SELECT batch_day, body FROM answers WHERE landed"))})
SELECT {_STORED_COLUMNS} FROM readings
WHERE batch_day NOT IN (SELECT batch_day FROM readings WHERE NOT ({HAS_KEY}))
QUALIFY row_number() OVER (
    PARTITION BY ts_local, lat, lon ORDER BY batch_day DESC, {ORDER_BY_VALUES}) = 1"""

TABLE_AFTER_ONE_DAY_SQL = f"""
WITH readings AS (SELECT * FROM ({CLEAN_ROWS}) WHERE batch_day = DATE '2025-10-26'),
accepted AS (
    SELECT DISTINCT batch_day FROM raw_documents WHERE batch_day = DATE '2025-10-26'
    EXCEPT SELECT batch_day FROM readings WHERE NOT ({HAS_KEY})),
incoming AS (
    SELECT {_STORED_COLUMNS} FROM readings SEMI JOIN accepted USING (batch_day)
    QUALIFY row_number() OVER (PARTITION BY ts_local, lat, lon ORDER BY {ORDER_BY_VALUES}) = 1)
{_DAYS_REPLACED_ROWS}"""

BACKFILL_REPORT_SQL = f"""
WITH readings AS ({CLEAN_ROWS}),
last_loads AS (
    SELECT * FROM run_log WHERE stage = 'load'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY batch_day)),
days AS (
    SELECT batch_day, CASE
        WHEN batch_day IN (SELECT batch_day FROM last_loads WHERE run_state = 'success') THEN 'done'
        WHEN batch_day NOT IN (SELECT batch_day FROM raw_documents) THEN 'no_input'
        WHEN batch_day IN (SELECT batch_day FROM readings WHERE NOT ({HAS_KEY})) THEN 'refused'
        ELSE 'loaded' END AS status
    FROM ({YEAR_ROWS})),
accepted AS (SELECT batch_day FROM days WHERE status = 'loaded'),
loaded AS (SELECT * FROM readings SEMI JOIN accepted USING (batch_day)),
incoming AS (SELECT DISTINCT ON (ts_local, lat, lon) * FROM loaded),
final AS ({_DAYS_REPLACED_ROWS})
SELECT batch_day, status,
       (SELECT count(DISTINCT (ts_local, lat, lon)) FROM loaded WHERE batch_day = days.batch_day)
           AS n_keys,
       (SELECT count(*) FROM final WHERE day_local = CAST(days.batch_day AS VARCHAR)) AS n_stored
FROM days"""

CATCH_UP_REPORT_SQL = f"""
WITH done AS (
    SELECT batch_day FROM run_log WHERE stage = 'load'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY batch_day) AND run_state = 'success'),
answers AS MATERIALIZED (
    SELECT batch_day, body
    FROM (SELECT *, CAST(epoch(batch_day) AS BIGINT) - 10800 AS start_ts
          FROM (FROM ({YEAR_ROWS}) ANTI JOIN done USING (batch_day)),
               (SELECT DISTINCT lat, lon FROM locations WHERE {HAS_VALID_COORDS}))
    LEFT JOIN ({_VALID_RESPONSE_ROWS}) USING (lat, lon, start_ts)),
readings AS ({clean_readings_sql(explode_responses_sql("SELECT batch_day, body FROM answers"))}),
days AS (
    SELECT batch_day, CASE
        WHEN batch_day IN (FROM done) THEN 'done'
        WHEN batch_day IN (SELECT batch_day FROM answers WHERE body IS NULL) THEN 'unanswered'
        WHEN batch_day IN (SELECT batch_day FROM readings WHERE NOT ({HAS_KEY})) THEN 'refused'
        ELSE 'loaded' END AS status
    FROM ({YEAR_ROWS})),
accepted AS (SELECT batch_day FROM days WHERE status = 'loaded'),
loaded AS (SELECT * FROM readings SEMI JOIN accepted USING (batch_day)),
incoming AS (SELECT DISTINCT ON (ts_local, lat, lon) * FROM loaded),
final AS ({_DAYS_REPLACED_ROWS})
SELECT batch_day, status,
       (SELECT count(*) FROM answers WHERE batch_day = days.batch_day) AS n_requests,
       (SELECT count(DISTINCT (ts_local, lat, lon)) FROM loaded WHERE batch_day = days.batch_day)
           AS n_keys,
       (SELECT count(*) FROM final WHERE CAST(ts_local AS DATE) = days.batch_day) AS n_stored
FROM days"""

ROLLED_BACK_TABLE_SQL = f"""
WITH ranked AS (
    SELECT *, run_tag = max(run_tag) OVER (PARTITION BY batch_day) AS withdrawn
    FROM ({repair_timestamps_sql("SELECT * FROM processed_readings")})),
usable AS (FROM ranked WHERE {REJECTION_REASON} IS NULL),
before AS (
    SELECT DISTINCT ON (ts_local, lat, lon) ts_local, lat, lon, withdrawn
    FROM usable ORDER BY {NEWEST_FIRST}),
incoming AS (
    SELECT DISTINCT ON (ts_local, lat, lon) * FROM usable WHERE NOT withdrawn
    ORDER BY {NEWEST_FIRST}),
accepted AS (SELECT DISTINCT batch_day FROM ranked WHERE NOT withdrawn)
SELECT {COLUMNS},
       coalesce(withdrawn, day_local IN (SELECT batch_day::VARCHAR FROM ranked), false) AS restored
FROM ({_DAYS_REPLACED_ROWS}) LEFT JOIN before USING (ts_local, lat, lon)"""

REPLACED_DAYS_SQL = f"""
WITH incoming AS ({DEDUPLICATED_ROWS}), accepted AS (SELECT DISTINCT batch_day FROM processed_readings)
{_DAYS_REPLACED_ROWS}"""

_IN_RECORDED_RANGE = "CAST(ts_local AS DATE) BETWEEN '2025-10-23' AND '2025-10-28'"

REFILLED_READINGS_SQL = f"""
WITH answers AS MATERIALIZED (
    SELECT start_ts, body FROM ({_VALID_RESPONSE_ROWS}) a
    SEMI JOIN (FROM ({REFETCH_PLAN_SQL}) WHERE local_date BETWEEN '2025-10-23' AND '2025-10-28') d
    ON a.lat = d.lat AND a.lon = d.lon AND a.start_ts <= d.end_ts AND a.end_ts >= d.start_ts
    WHERE (start_ts + 10800) % 86400 = 0)
SELECT {_STORED_COLUMNS} FROM ({clean_readings_sql(explode_responses_sql("FROM answers"))})
ANTI JOIN (FROM warehouse_readings WHERE aqi BETWEEN 1 AND 5) USING (ts_local, lat, lon)
WHERE {HAS_KEY} AND {_IN_RECORDED_RANGE} AND aqi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts_local, lat, lon ORDER BY start_ts DESC, {ORDER_BY_VALUES}) = 1"""

RELOADED_WINDOWS_SQL = f"""
WITH incoming AS ({DEDUPLICATED_ROWS}),
windows AS (
    SELECT DISTINCT {unix_to_kyiv_time("epoch(batch_day) - 10800")} AS opens,
                    {unix_to_kyiv_time("epoch(batch_day) + 75600")} AS closes
    FROM processed_readings)
SELECT * FROM incoming
UNION ALL
SELECT {COLUMNS} FROM warehouse_readings
ANTI JOIN incoming USING (ts_local, lat, lon)
ANTI JOIN windows ON ts_local >= opens AND ts_local < closes"""

CORRECTED_TABLE_SQL = f"""
WITH incoming AS ({DEDUPLICATED_ROWS})
SELECT n.*, CASE WHEN s.lat IS NULL THEN 'inserted' WHEN {_DIFFERS} THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM incoming n LEFT JOIN warehouse_readings s USING (ts_local, lat, lon)
UNION ALL
SELECT {COLUMNS}, 'unchanged' FROM warehouse_readings
ANTI JOIN incoming USING (ts_local, lat, lon)"""

QUARANTINED_ROWS_SQL = f"""
SELECT original.*, reason
FROM (SELECT original, {REJECTION_REASON} AS reason
      FROM (SELECT d AS original, day_local, ts_local_str, aqi_category,
                   coalesce({parse_timestamp("trim(ts_local, ' ')", " T")},
                            {parse_timestamp("ts_local_str")}) AS ts_local,
                   {number("lat")} AS lat, {number("lon")} AS lon
            FROM drifted_readings d))
WHERE reason IS NOT NULL"""

CHANGE_FEED_SQL = f"""
SELECT ts_local, lat, lon,
       CASE WHEN s.lat IS NULL THEN 'insert' WHEN n.lat IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           {expand_template("CASE WHEN n.# IS DISTINCT FROM s.# THEN '#' END", NON_KEY_COLUMNS)})
       END AS changed_columns
FROM ({DEDUPLICATED_ROWS}) n FULL JOIN warehouse_readings s USING (ts_local, lat, lon)
WHERE CASE WHEN n.lat IS NULL
           THEN s.day_local IN (SELECT CAST(batch_day AS VARCHAR) FROM processed_readings)
           ELSE s.lat IS NULL OR {_DIFFERS} END"""

COMPACTED_RUNS_SQL = f"""
WITH timed AS (SELECT *, {READING_TIME} AS moment FROM processed_readings)
SELECT * EXCLUDE (moment) FROM timed
WHERE moment IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_day, moment, lat, lon
                           ORDER BY run_tag DESC, {expand_template("# NULLS LAST", READING_COLUMNS)}) = 1
UNION ALL
SELECT DISTINCT * EXCLUDE (moment) FROM timed WHERE moment IS NULL OR lat IS NULL OR lon IS NULL"""

_TIMED_ROWS = f"""
SELECT * FROM (SELECT * REPLACE ({READING_TIME} AS ts_local) FROM processed_readings)
WHERE {HAS_KEY}"""

REVISION_HISTORY_SQL = f"""
WITH per_run AS (
    SELECT *, (aqi, {AMOUNTS}) AS measured FROM ({_TIMED_ROWS})
    QUALIFY row_number() OVER (
        PARTITION BY ts_local, lat, lon, run_tag ORDER BY {ORDER_BY_VALUES}) = 1),
starts AS (
    SELECT * FROM per_run
    QUALIFY measured IS DISTINCT FROM lag(measured) OVER (
        PARTITION BY ts_local, lat, lon ORDER BY run_tag))
SELECT ts_local, lat, lon, CAST(row_number() OVER versions AS INTEGER) AS version_no,
       run_tag AS from_tag, lead(run_tag) OVER versions AS to_tag, aqi, {AMOUNTS}
FROM starts WINDOW versions AS (PARTITION BY ts_local, lat, lon ORDER BY run_tag)"""

RECLEANED_TABLE_SQL = f"""
SELECT n.*, {_DIFFERS} AS changed
FROM (SELECT strftime(ts_local, '%Y-%m-%d') AS day_local,
             strftime(ts_local, '%Y-%m-%d %H:%M:%S') AS ts_local_str, ts_local, lat, lon,
             {VALID_AQI} AS aqi, {LABEL} AS aqi_category, {expand_template(valid_or_null("#") + " AS #")}
      FROM warehouse_readings) n
JOIN warehouse_readings s USING (ts_local, lat, lon)"""

REFRESHED_SUMMARY_SQL = f"""
WITH incoming AS (
    SELECT ts_local, lat, lon, aqi, pm25_ugm3, true AS corrected FROM ({_TIMED_ROWS})
    QUALIFY row_number() OVER (
        PARTITION BY ts_local, lat, lon
        ORDER BY batch_day DESC, run_tag DESC, aqi NULLS LAST, pm25_ugm3 NULLS LAST) = 1)
SELECT lat, lon, CAST(ts_local AS DATE) AS local_date, count(*) AS n_readings,
       CAST(max({VALID_AQI}) AS INTEGER) AS max_aqi, avg({valid_or_null("pm25_ugm3")}) AS mean_pm25,
       bool_or(corrected) AS refreshed
FROM (SELECT * FROM incoming
      UNION ALL
      SELECT ts_local, lat, lon, aqi, pm25_ugm3, false FROM warehouse_readings
      ANTI JOIN incoming USING (ts_local, lat, lon))
GROUP BY ALL"""
