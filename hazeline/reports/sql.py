"""Reference SQL for the reports (DuckDB dialect), written for clarity rather than scale."""

from hazeline.operators.sql import (
    AMOUNTS,
    LABEL,
    HAS_VALID_COORDS,
    VALID_AQI,
    expand_template,
    unix_to_kyiv_time,
    kyiv_time_to_unix,
    valid_or_null,
)
from hazeline.schema import POLLUTANTS

_PM25 = valid_or_null("pm25_ugm3")
_SHORT_NAMES = [name.removesuffix("_ugm3") for name in POLLUTANTS]

UNPIVOTED_ROWS = f"""
SELECT ts_local, lat, lon, aqi, unnest({list(POLLUTANTS)}) AS pollutant,
       unnest(range(8)) AS position, unnest([{AMOUNTS}]) AS v
FROM warehouse_readings"""

VALID_UNPIVOTED_ROWS = (
    f"SELECT * FROM ({UNPIVOTED_ROWS}) WHERE {valid_or_null('v')} IS NOT NULL"
)

HOURLY_PM25_ROWS = f"""
SELECT lat, lon, date_trunc('hour', ts_local) AS hour_start, avg({_PM25}) AS v
FROM warehouse_readings GROUP BY ALL HAVING v IS NOT NULL"""

DAILY_PM25_ROWS = f"""
SELECT lat, lon, CAST(ts_local AS DATE) AS local_date, avg({_PM25}) AS v
FROM warehouse_readings GROUP BY ALL HAVING v IS NOT NULL"""

_REPRESENTATIVE_DAY_ROWS = f"""
SELECT lat, lon, pollutant, CAST(hour_start AS DATE) AS local_date, count(*) AS n_hours,
       avg(v) AS day_mean
FROM (SELECT lat, lon, pollutant, date_trunc('hour', ts_local) AS hour_start, avg(v) AS v
      FROM ({VALID_UNPIVOTED_ROWS}) GROUP BY ALL)
GROUP BY ALL HAVING n_hours >= 18"""

REFETCH_PLAN_SQL = f"""
WITH dates AS (
    SELECT lat, lon,
           CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS local_date
    FROM (SELECT lat, lon, CAST(min(ts_local) AS DATE) AS first, CAST(max(ts_local) AS DATE) AS last
          FROM warehouse_readings GROUP BY ALL)),
hours AS (
    SELECT DISTINCT * EXCLUDE (instant), {unix_to_kyiv_time("instant")} AS hour_start
    FROM (SELECT *, unnest(range(start_ts, end_ts, 3600)) AS instant
          FROM (SELECT *, {kyiv_time_to_unix("local_date")} AS start_ts,
                       {kyiv_time_to_unix("local_date + 1")} - 1 AS end_ts FROM dates))),
covered AS (
    SELECT DISTINCT lat, lon, date_trunc('hour', ts_local) AS hour_start, true AS seen
    FROM warehouse_readings WHERE aqi BETWEEN 1 AND 5)
SELECT lat, lon, local_date, CAST(count(*) AS INTEGER) AS expected_hours,
       CAST(count(*) - count(seen) AS INTEGER) AS missing_hours, start_ts, end_ts
FROM hours LEFT JOIN covered USING (lat, lon, hour_start)
GROUP BY ALL HAVING missing_hours > 0"""

READING_GAPS_SQL = f"""
WITH instants AS (
    SELECT lat, lon, ts_local, min(instant) AS instant
    FROM (SELECT lat, lon, ts_local, epoch(ts_local) - unnest([7200, 10800]) AS instant
          FROM warehouse_readings)
    WHERE {unix_to_kyiv_time("instant")} = ts_local GROUP BY ALL)
SELECT lat, lon, lag(ts_local) OVER site AS gap_start, ts_local AS gap_end,
       CAST(instant - lag(instant) OVER site AS BIGINT) AS gap_seconds
FROM instants WINDOW site AS (PARTITION BY lat, lon ORDER BY ts_local)
QUALIFY gap_seconds > 3600"""

STUCK_VALUES_SQL = f"""
SELECT lat, lon, pollutant, min(ts_local) AS first_ts, max(ts_local) AS last_ts,
       count(*) AS n_readings, v AS stuck_value
FROM (SELECT *, row_number() OVER (PARTITION BY lat, lon, pollutant ORDER BY ts_local)
              - row_number() OVER (PARTITION BY lat, lon, pollutant, v ORDER BY ts_local) AS run
      FROM ({UNPIVOTED_ROWS}))
WHERE isfinite(v) AND v > 0
GROUP BY lat, lon, pollutant, v, run HAVING count(*) >= 6"""

DAILY_SITE_SUMMARY_SQL = f"""
SELECT lat, lon, CAST(ts_local AS DATE) AS local_date, count(*) AS n_readings,
       count(DISTINCT hour(ts_local)) AS n_hours, max({VALID_AQI}) AS max_aqi,
       arg_max({LABEL}, {VALID_AQI}) AS worst_category,
       first(ts_local ORDER BY aqi DESC, ts_local) FILTER (aqi BETWEEN 1 AND 5) AS worst_ts,
       {expand_template(f"avg({valid_or_null('#_ugm3')}) AS mean_#", _SHORT_NAMES)}
FROM warehouse_readings GROUP BY ALL"""

_AREA_NAME = "coalesce(nullif(lower(trim(#, ' ')), ''), 'unknown') AS #"

CATEGORY_ROLLUP_SQL = f"""
WITH places AS (
    SELECT * FROM locations QUALIFY location_id = min(location_id) OVER (PARTITION BY lat, lon)),
placed AS (
    SELECT {expand_template(_AREA_NAME, ["province", "town"])},
           coalesce({LABEL}, 'Missing') AS category
    FROM warehouse_readings LEFT JOIN places USING (lat, lon)),
counts AS (
    SELECT 'town' AS area_level, *, count(*) AS n_readings FROM placed GROUP BY ALL
    UNION ALL SELECT 'province', province, '', category, count(*) FROM placed GROUP BY ALL
    UNION ALL SELECT 'total', '', '', category, count(*) FROM placed GROUP BY ALL)
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY area_level, province, town) AS share
FROM counts"""

WORST_SITES_SQL = f"""
SELECT local_date,
       CAST(row_number() OVER (PARTITION BY local_date ORDER BY round(day_mean, 6) DESC, lat, lon)
            AS INTEGER) AS place,
       lat, lon, n_hours, day_mean AS mean_pm25
FROM ({_REPRESENTATIVE_DAY_ROWS}) WHERE pollutant = 'pm25_ugm3' QUALIFY place <= 10"""

WEEKLY_PROFILE_SQL = f"""
SELECT lat, lon, CAST(isodow(ts_local) AS INTEGER) AS weekday_no,
       CAST(hour(ts_local) AS INTEGER) AS hour_no, count(*) AS n_readings,
       {expand_template(f"avg({valid_or_null('#_ugm3')}) AS mean_#", ["no2", "o3", "pm25"])},
       mean_no2 / nullif(any_value(site_no2), 0) AS no2_index
FROM (SELECT *, avg({valid_or_null("no2_ugm3")}) OVER (PARTITION BY lat, lon) AS site_no2
      FROM warehouse_readings)
GROUP BY 1, 2, 3, 4"""

ROLLING_MEANS_SQL = f"""
SELECT ts_local, lat, lon, count({_PM25}) OVER long AS n_pm25, avg({_PM25}) OVER long AS pm25_24h,
       count({valid_or_null("o3_ugm3")}) OVER short AS n_o3, avg({valid_or_null("o3_ugm3")}) OVER short AS o3_8h
FROM warehouse_readings
WINDOW long AS (PARTITION BY lat, lon ORDER BY epoch_us(ts_local) RANGE 86399999999 PRECEDING),
       short AS (PARTITION BY lat, lon ORDER BY epoch_us(ts_local) RANGE 28799999999 PRECEDING)"""

FILLED_SERIES_SQL = f"""
WITH observed AS ({HOURLY_PM25_ROWS}),
hours AS (
    SELECT lat, lon, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
        AS hour_start
    FROM observed GROUP BY lat, lon),
bridged AS (
    SELECT h.*, a.v AS left_value, b.v AS right_value,
           date_diff('hour', a.hour_start, h.hour_start) AS step,
           date_diff('hour', a.hour_start, b.hour_start) AS span
    FROM hours h
    ASOF JOIN observed a ON a.lat = h.lat AND a.lon = h.lon AND a.hour_start <= h.hour_start
    ASOF JOIN observed b ON b.lat = h.lat AND b.lon = h.lon AND b.hour_start >= h.hour_start)
SELECT lat, lon, hour_start,
       CASE WHEN span = 0 THEN left_value
            WHEN span <= 7 THEN left_value + (right_value - left_value) * step / span END AS pm25,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'interpolated' ELSE 'missing' END
           AS origin
FROM bridged"""

POOR_AIR_EPISODES_SQL = f"""
SELECT lat, lon, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start) AS n_hours, count(*) AS n_readings, max(aqi) AS peak_aqi,
       max({_PM25}) AS peak_pm25
FROM (SELECT *, date_trunc('hour', ts_local) AS hour_start,
             epoch(hour_start) / 3600
                 - dense_rank() OVER (PARTITION BY lat, lon ORDER BY hour_start) AS episode
      FROM warehouse_readings WHERE aqi IN (4, 5))
GROUP BY lat, lon, episode HAVING n_hours >= 3"""

LIMIT_EXCEEDANCES_SQL = f"""
WITH days AS (
    SELECT *, round(day_mean, 6) >= lower_ugm3 AS is_over,
           local_date - CAST(row_number() OVER (
               PARTITION BY lat, lon, pollutant, is_over ORDER BY local_date) AS INTEGER) AS streak
    FROM ({_REPRESENTATIVE_DAY_ROWS}) JOIN pollutant_bands USING (pollutant) WHERE aqi_level = 3)
SELECT lat, lon, pollutant, lower_ugm3 AS limit_ugm3, count(*) AS days_judged,
       count(*) FILTER (is_over) AS days_over,
       coalesce(max(length) FILTER (is_over), 0) AS longest_streak, max(day_mean) AS worst_mean
FROM (SELECT *, count(*) OVER (PARTITION BY lat, lon, pollutant, is_over, streak) AS length
      FROM days)
GROUP BY ALL"""

DOMINANT_POLLUTANT_SQL = f"""
SELECT ts_local, lat, lon, band_aqi, dominant, band_aqi - {VALID_AQI} AS aqi_difference
FROM warehouse_readings
LEFT JOIN (SELECT ts_local, lat, lon, max(aqi_level) AS band_aqi,
                  first(pollutant ORDER BY aqi_level DESC, position) AS dominant
           FROM ({VALID_UNPIVOTED_ROWS}) JOIN pollutant_bands USING (pollutant)
           WHERE lower_ugm3 <= v GROUP BY ALL) USING (ts_local, lat, lon)"""

_MONTHLY_CELL_ROWS = f"""
SELECT *, CAST(date_trunc('month', ts_local) AS DATE) AS month_start FROM ({VALID_UNPIVOTED_ROWS})"""

MONTHLY_PERCENTILES_SQL = f"""
SELECT lat, lon, month_start, pollutant, n_values,
       {expand_template("sorted[(n_values * # + 99) // 100] AS p#", ["50", "90", "98"])},
       sorted[-1] AS max_value
FROM (SELECT lat, lon, month_start, pollutant, count(*) AS n_values, list(v ORDER BY v) AS sorted
      FROM ({_MONTHLY_CELL_ROWS}) GROUP BY ALL)"""

SPIKE_OUTLIERS_SQL = f"""
SELECT ts_local, lat, lon, pollutant, v AS value_ugm3, group_median,
       (v - group_median) / (1.4826 * nullif(median(abs(v - group_median)) OVER peers, 0)) AS score
FROM (SELECT *, median(v) OVER (PARTITION BY lat, lon, month_start, pollutant) AS group_median
      FROM ({_MONTHLY_CELL_ROWS}))
WINDOW peers AS (PARTITION BY lat, lon, month_start, pollutant)
QUALIFY count(*) OVER peers >= 24 AND score > 5"""

CLIPPED_BASELINES_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT lat, lon, pollutant, count(*) AS n_values, 0 AS n_rounds, list(v) AS kept
    FROM ({VALID_UNPIVOTED_ROWS}) GROUP BY ALL HAVING n_values >= 24
    UNION ALL
    SELECT lat, lon, pollutant, n_values, n_rounds + 1,
           list_filter(kept, lambda v: abs(v - centre) <= 3 * deviation + 1e-9) AS left_over
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE n_rounds < 10 AND len(left_over) < len(kept))
SELECT lat, lon, pollutant, n_values, n_rounds, len(kept) AS n_kept, list_avg(kept) AS baseline,
       list_max(kept) AS max_kept
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY lat, lon, pollutant)"""

SITE_TRENDS_SQL = f"""
WITH days AS (SELECT *, count(*) OVER (PARTITION BY lat, lon) AS n_days FROM ({DAILY_PM25_ROWS}))
SELECT lat, lon, n_days, median((b.v - a.v) / (b.local_date - a.local_date)) AS slope_per_day,
       count(*) FILTER (b.v - a.v > 1e-9) AS n_rising,
       count(*) FILTER (a.v - b.v > 1e-9) AS n_falling
FROM days a JOIN days b USING (lat, lon, n_days)
WHERE a.local_date < b.local_date AND n_days >= 7 GROUP BY ALL"""

LEVEL_SHIFTS_SQL = f"""
WITH days AS ({DAILY_PM25_ROWS}),
splits AS (
    SELECT lat, lon, s.local_date AS shift_date,
           count(*) FILTER (d.local_date < s.local_date) AS n_before,
           count(*) FILTER (d.local_date >= s.local_date) AS n_after,
           avg(d.v) FILTER (d.local_date < s.local_date) AS mean_before,
           avg(d.v) FILTER (d.local_date >= s.local_date) AS mean_after
    FROM days s JOIN days d USING (lat, lon) GROUP BY ALL)
SELECT *, n_before * n_after / (n_before + n_after) * pow(mean_after - mean_before, 2) AS gain
FROM splits WHERE n_before >= 5 AND n_after >= 5
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY round(gain, 6) DESC, shift_date) = 1"""

REGIONAL_OUTAGES_SQL = f"""
WITH heard AS (
    SELECT DISTINCT lat, lon, date_trunc('hour', ts_local) AS h, true AS seen
    FROM warehouse_readings WHERE {HAS_VALID_COORDS}),
failing AS (
    SELECT CAST(floor(lat) AS INTEGER) AS cell_y, CAST(floor(lon) AS INTEGER) AS cell_x, h,
           count(*) AS active, count(*) - count(seen) AS silent
    FROM (SELECT lat, lon, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h
          FROM heard GROUP BY lat, lon)
    LEFT JOIN heard USING (lat, lon, h)
    WHERE {unix_to_kyiv_time(kyiv_time_to_unix("h"))} = h
    GROUP BY ALL HAVING silent >= 3 AND 2 * silent > active)
SELECT cell_y, cell_x, min(h) AS first_hour, max(h) AS last_hour, max(active) AS n_sites,
       CAST(sum(silent) AS BIGINT) AS n_silent_hours
FROM (SELECT *, epoch(h) / 3600 - rank() OVER (PARTITION BY cell_y, cell_x ORDER BY h) AS outage
      FROM failing)
GROUP BY cell_y, cell_x, outage"""

VALUE_DRIFT_SQL = f"""
WITH days AS (
    SELECT lat, lon, CAST(ts_local AS DATE) AS d, pollutant, log2(1 + avg(v)) AS level
    FROM ({VALID_UNPIVOTED_ROWS}) GROUP BY ALL),
samples AS (
    SELECT a.d AS local_date, pollutant, level, a.d = b.d AS own
    FROM (SELECT DISTINCT d, pollutant FROM days) a JOIN days b USING (pollutant)
    WHERE b.d BETWEEN a.d - 14 AND a.d)
SELECT local_date, pollutant, count(*) FILTER (own) AS n_sites,
       count(*) FILTER (NOT own) AS n_baseline, max(abs(now - before)) AS distance,
       pow(2, avg(level) FILTER (own) - avg(level) FILTER (NOT own)) AS level_ratio
FROM (SELECT *, count(*) FILTER (own) OVER below / count(*) FILTER (own) OVER whole AS now,
             count(*) FILTER (NOT own) OVER below / count(*) FILTER (NOT own) OVER whole AS before
      FROM samples
      WINDOW whole AS (PARTITION BY local_date, pollutant),
             below AS (PARTITION BY local_date, pollutant ORDER BY floor(level * 8)))
GROUP BY ALL HAVING n_baseline > 0"""

OZONE_PEAKS_SQL = f"""
WITH hours AS (
    SELECT lat, lon, date_trunc('hour', ts_local) AS h, avg({valid_or_null("o3_ugm3")}) AS v
    FROM warehouse_readings GROUP BY ALL),
means AS (
    SELECT lat, lon, last_hour, avg(v) AS mean
    FROM (SELECT *, h + to_hours(unnest(range(8))) AS last_hour FROM hours)
    GROUP BY ALL HAVING count(v) >= 6)
SELECT lat, lon, CAST(last_hour AS DATE) AS local_date, count(*) AS n_means,
       max(mean) AS peak_o3_8h, count(*) >= 18 AS complete
FROM means GROUP BY ALL"""

NOWCAST_SQL = f"""
WITH hours AS ({HOURLY_PM25_ROWS}),
recent AS (
    SELECT lat, lon, a.hour_start, a.v AS pm25, b.v,
           date_diff('hour', b.hour_start, a.hour_start) AS age,
           greatest(coalesce(min(b.v) OVER past / nullif(max(b.v) OVER past, 0), 1), 0.5) AS weight
    FROM hours a JOIN hours b USING (lat, lon) WHERE age BETWEEN 0 AND 11
    WINDOW past AS (PARTITION BY lat, lon, a.hour_start))
SELECT lat, lon, hour_start, pm25, weight, weighted_avg(v, pow(weight, age)) AS nowcast_pm25
FROM recent GROUP BY 1, 2, 3, 4, 5 HAVING count(*) FILTER (age <= 2) >= 2"""
