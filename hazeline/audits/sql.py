"""SQL equivalents of the audits (DuckDB dialect)."""

from hazeline.operators.sql import (
    AMOUNTS,
    FLAT_READINGS_SQL,
    HAS_KEY,
    IS_OBJECT,
    ORDER_BY_VALUES,
    KEYED_ROWS,
    PREPARED_RUNS_SQL,
    READING_TIME,
    REQUEST_DAY,
    expand_template,
    parse_timestamp,
    unix_to_kyiv_time,
    kyiv_time_to_unix,
    number,
)
from hazeline.schema import COMPONENTS, KEY, MEASURES

_HAS_SITE = "lat IS NOT NULL AND lon IS NOT NULL"

FETCH_RELIABILITY_SQL = f"""
WITH judged AS (
    SELECT *, {REQUEST_DAY} AS batch_day, (lat, lon, start_ts, end_ts) AS request,
           coalesce(http_status = 200, false) AND {IS_OBJECT} AS good
    FROM api_responses)
SELECT batch_day, count(DISTINCT request) AS n_requests,
       count(DISTINCT request) FILTER (good AND attempt = 1) AS n_first_try,
       count(DISTINCT request) FILTER (good AND attempt BETWEEN 1 AND 4) - n_first_try
           AS n_recovered,
       n_requests - n_first_try - n_recovered AS n_failed, count(*) AS n_responses,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_no_answer,
       count(*) FILTER (http_status = 200 AND NOT good) AS n_corrupt
FROM judged GROUP BY batch_day"""

FIELD_CENSUS_SQL = rf"""
SELECT batch_day,
       replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS n_values, count(DISTINCT response_id) AS n_documents
FROM (SELECT response_id, {REQUEST_DAY} AS batch_day, body FROM api_responses
      WHERE http_status = 200 AND {IS_OBJECT}), json_tree(body) AS node
WHERE node.fullkey <> '$'
GROUP BY ALL"""

LATE_LANDINGS_SQL = f"""
WITH delays AS (
    SELECT batch_day, coord.lat AS lat, coord.lon AS lon,
           epoch_us(landed_at) // 1000000 - {kyiv_time_to_unix("batch_day + INTERVAL 29 HOUR")} AS delay,
           delay > 21600 AS late
    FROM raw_documents)
SELECT batch_day, count(*) AS n_documents, count(*) FILTER (late) AS n_late,
       max(delay) AS max_delay_seconds,
       count(DISTINCT (lat, lon)) FILTER ({_HAS_SITE} AND all_late) AS n_sites_missed,
       count(DISTINCT (lat, lon)) FILTER ({_HAS_SITE} AND late AND NOT all_late) AS n_sites_revised
FROM (SELECT *, bool_and(late) OVER (PARTITION BY batch_day, lat, lon) AS all_late FROM delays)
GROUP BY batch_day"""

_FIELDS = {"aqi": "aqi", **COMPONENTS}

CLEANING_AUDIT_SQL = f"""
WITH cells AS (
    SELECT *, CASE WHEN field_name = 'aqi' THEN v NOT BETWEEN 1 AND 5 ELSE v < 0 END AS invalid,
           v IS NULL AS missing
    FROM (SELECT batch_day, lat, lon, unnest({list(_FIELDS)}) AS field_name,
                 unnest([{", ".join(_FIELDS.values())}]) AS v
          FROM ({FLAT_READINGS_SQL})))
SELECT batch_day, field_name, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (invalid) AS n_invalid, count(*) FILTER (NOT invalid) AS n_kept,
       count(DISTINCT (lat, lon)) FILTER (invalid AND {_HAS_SITE}) AS n_sites_invalid,
       max(v) FILTER (NOT invalid) AS max_kept
FROM (SELECT DISTINCT batch_day, unnest({list(_FIELDS)}) AS field_name FROM raw_documents)
LEFT JOIN cells USING (batch_day, field_name)
GROUP BY ALL"""

KEY_CONFLICTS_SQL = f"""
SELECT ts_local, lat, lon, count(*) AS n_readings, count(DISTINCT dt) AS n_instants,
       count(DISTINCT batch_day) AS n_batches, count(DISTINCT (aqi, {AMOUNTS})) AS n_variants,
       CASE WHEN n_instants > 1 THEN 'clock_change' WHEN n_variants > 1 THEN 'conflict'
            ELSE 'repeat' END AS cause
FROM ({KEYED_ROWS}) GROUP BY ts_local, lat, lon HAVING count(*) > 1"""

BATCH_DAY_SPILL_SQL = f"""
SELECT batch_day, local_date, CAST(local_date - batch_day AS INTEGER) AS days_off,
       count(*) AS n_readings, count(DISTINCT (lat, lon)) FILTER ({_HAS_SITE}) AS n_sites,
       count(*) FILTER (dt - epoch(batch_day) NOT BETWEEN -10800 AND 75599) AS n_outside_window
FROM (SELECT *, CAST({unix_to_kyiv_time("dt")} AS DATE) AS local_date FROM ({FLAT_READINGS_SQL}))
WHERE dt IS NOT NULL GROUP BY batch_day, local_date"""

CONSTRAINT_VIOLATIONS_SQL = f"""
UNPIVOT (
    SELECT batch_day, count(*) FILTER (NOT ({HAS_KEY})) AS null_key,
           count(*) - null_key - count(DISTINCT (ts_local, lat, lon)) FILTER ({HAS_KEY})
               AS repeated_key,
           count(*) FILTER (length(day_local) > 10) AS day_too_long,
           count(*) FILTER (length(ts_local_str) > 19) AS time_too_long,
           count(*) FILTER (length(aqi_category) > 16) AS category_too_long,
           count(*) FILTER (day_local <> strftime(ts_local, '%Y-%m-%d')) AS wrong_day,
           count(*) FILTER (ts_local_str <> strftime(ts_local, '%Y-%m-%d %H:%M:%S')) AS wrong_time
    FROM ({PREPARED_RUNS_SQL}) GROUP BY batch_day)
ON COLUMNS(* EXCLUDE (batch_day)) INTO NAME rule_name VALUE n_rows"""

CAST_FAILURES_SQL = f"""
WITH cells AS (
    SELECT *, CASE column_name
        WHEN 'ts_local' THEN {parse_timestamp("trim(v, ' ')", " T")} IS NOT NULL
        WHEN 'aqi' THEN TRY_CAST(round({number("v")}) AS INTEGER) IS NOT NULL
        ELSE {number("v")} IS NOT NULL END AS casts,
        count(*) OVER (PARTITION BY batch_day, run_tag, column_name, v) AS copies
    FROM (SELECT batch_day, run_tag, unnest({[*KEY, *MEASURES]}) AS column_name,
                 unnest([{expand_template("#", (*KEY, *MEASURES))}]) AS v
          FROM drifted_readings))
SELECT batch_day, run_tag, column_name, count(*) - count(v) AS n_null,
       count(*) FILTER (casts) AS n_cast, count(v) - n_cast AS n_failed,
       first(v ORDER BY copies DESC, v) FILTER (v IS NOT NULL AND NOT casts) AS top_failure
FROM cells GROUP BY batch_day, run_tag, column_name"""

RECONCILED_LAYERS_SQL = f"""
SELECT CAST(ts_local AS DATE) AS local_date, count(r) AS n_raw, count(p) AS n_processed,
       count(s) AS n_stored, count(r) FILTER (p IS NULL) AS n_not_processed,
       count(p) FILTER (s IS NULL) AS n_not_stored,
       count(s) FILTER (r IS NULL AND p IS NULL) AS n_stored_only
FROM (SELECT DISTINCT ts_local, lat, lon, 1 AS r FROM ({KEYED_ROWS}))
FULL JOIN (SELECT DISTINCT {READING_TIME} AS ts_local, lat, lon, 1 AS p FROM processed_readings)
    USING (ts_local, lat, lon)
FULL JOIN (SELECT ts_local, lat, lon, 1 AS s FROM warehouse_readings) USING (ts_local, lat, lon)
WHERE {HAS_KEY} GROUP BY ALL"""

RERUN_DIFFERENCES_SQL = f"""
WITH timed AS (SELECT * REPLACE ({READING_TIME} AS ts_local) FROM processed_readings),
keys AS (
    SELECT batch_day, run_tag, (ts_local, lat, lon) AS key, (aqi, {AMOUNTS}) AS measured
    FROM timed WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY batch_day, run_tag, key ORDER BY {ORDER_BY_VALUES}) = 1),
runs AS (
    SELECT *, lag(run_tag) OVER (PARTITION BY batch_day ORDER BY run_tag) AS previous_tag
    FROM (SELECT batch_day, run_tag, count(*) FILTER (NOT ({HAS_KEY})) AS n_unusable
          FROM timed GROUP BY ALL)),
earlier AS (
    SELECT batch_day, runs.run_tag, key, measured
    FROM keys JOIN runs USING (batch_day) WHERE keys.run_tag = previous_tag)
SELECT batch_day, run_tag, previous_tag, count(n.key) AS n_keys,
       count(n.key) FILTER (o.key IS NULL) AS n_added,
       count(o.key) FILTER (n.key IS NULL) AS n_dropped,
       count(*) FILTER (n.key = o.key AND n.measured IS DISTINCT FROM o.measured) AS n_revised,
       count(n.key) FILTER (n.measured IS NOT DISTINCT FROM o.measured) AS n_repeated,
       any_value(n_unusable) AS n_unusable
FROM keys n FULL JOIN earlier o USING (batch_day, run_tag, key)
RIGHT JOIN runs USING (batch_day, run_tag)
GROUP BY 1, 2, 3"""
