"""Reference batch SQL (DuckDB dialect) defining the expected final output of each stream."""

from hazeline.operators.sql import (
    COLUMNS,
    LABEL,
    ORDER_BY_VALUES,
    KEYED_ROWS,
    valid_or_null,
)
from hazeline.plans.sql import CLEAN_READINGS_SQL, REPLACED_DAYS_SQL

FOLLOWED_DAYS_TABLE_SQL = f"""
SELECT {COLUMNS} FROM (SELECT * REPLACE (CAST(aqi AS INTEGER) AS aqi) FROM ({KEYED_ROWS}))
QUALIFY row_number() OVER (
    PARTITION BY ts_local, lat, lon ORDER BY batch_day DESC, {ORDER_BY_VALUES}) = 1"""

STREAMED_READINGS_SQL = CLEAN_READINGS_SQL

STREAMED_RUNS_TABLE_SQL = REPLACED_DAYS_SQL

STREAMED_DOCUMENTS_TABLE_SQL = f"""
SELECT {COLUMNS} FROM (SELECT * REPLACE (CAST(aqi AS INTEGER) AS aqi) FROM ({KEYED_ROWS}))
QUALIFY row_number() OVER (
    PARTITION BY ts_local, lat, lon ORDER BY landed_at DESC, {ORDER_BY_VALUES}) = 1"""

DAILY_MEANS_SQL = f"""
SELECT lat, lon, CAST(ts_local AS DATE) AS local_date, count(*) AS n_readings,
       CAST(max(aqi) AS INTEGER) AS max_aqi, avg(pm25) AS mean_pm25
FROM (SELECT *, {valid_or_null("pm25_ugm3")} AS pm25 FROM ({KEYED_ROWS})
      QUALIFY row_number() OVER (
          PARTITION BY lat, lon, dt ORDER BY landed_at DESC, aqi NULLS LAST, pm25 NULLS LAST) = 1)
GROUP BY ALL"""

CONDITIONS_BOARD_SQL = f"""
WITH instants AS (
    SELECT lat, lon, dt, ts_local, CAST(aqi AS INTEGER) AS aqi FROM ({KEYED_ROWS})
    WHERE aqi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lon, dt ORDER BY landed_at DESC, aqi) = 1)
SELECT *, {LABEL} AS aqi_category, lead(dt) OVER newest AS previous_dt,
       lead(aqi) OVER newest AS previous_aqi
FROM instants WINDOW newest AS (PARTITION BY lat, lon ORDER BY dt DESC)
QUALIFY row_number() OVER newest = 1"""

POOR_AIR_ALERTS_SQL = f"""
WITH bad AS (
    SELECT lat, lon, dt, max(aqi) AS aqi,
           dt - lag(dt) OVER (PARTITION BY lat, lon ORDER BY dt) AS pause
    FROM ({KEYED_ROWS}) WHERE aqi >= 4 GROUP BY lat, lon, dt)
SELECT lat, lon, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_instants,
       CAST(max(aqi) AS INTEGER) AS peak_aqi
FROM (SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY lat, lon ORDER BY dt) AS spell
      FROM bad)
GROUP BY lat, lon, spell HAVING last_dt - first_dt >= 7200"""

STAGE_PROGRESS_SQL = """
SELECT batch_day, lat, lon, coalesce(documents, 0) AS n_documents, last_landed_at,
       coalesce(runs, 0) AS n_runs, last_run_tag,
       CASE WHEN runs IS NULL THEN 'waiting' WHEN documents IS NULL THEN 'orphan'
            ELSE 'cleaned' END AS progress
FROM (SELECT batch_day, coord.lat AS lat, coord.lon AS lon, count(*) AS documents,
             max(landed_at) AS last_landed_at
      FROM raw_documents GROUP BY ALL)
FULL JOIN (SELECT batch_day, lat, lon, count(DISTINCT run_tag) AS runs, max(run_tag) AS last_run_tag
           FROM processed_readings GROUP BY ALL) USING (batch_day, lat, lon)
WHERE lat IS NOT NULL AND lon IS NOT NULL"""

LANDING_VOLUMES_SQL = """
SELECT coord.lat AS lat, coord.lon AS lon, date_trunc('hour', landed_at) AS landing_hour,
       count(*) AS n_documents, CAST(coalesce(sum(len(list)), 0) AS BIGINT) AS n_readings,
       min(batch_day) AS oldest_batch_day
FROM raw_documents WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""
