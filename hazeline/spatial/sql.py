"""Brute-force reference SQL (DuckDB dialect) for validating the spatial queries on small inputs."""

from hazeline.operators.sql import HAS_VALID_COORDS, valid_or_null
from hazeline.reports.sql import DAILY_PM25_ROWS, HOURLY_PM25_ROWS

_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

# Connected components: propagate the minimum id along the edges in "links" to label all "nodes".
_COMPONENT_LABELS_CTE = """
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT links.b, min(labels.label) FROM labels
    JOIN links ON links.a = labels.id JOIN recurring.labels known ON known.id = links.b
    WHERE labels.label < known.label GROUP BY links.b)"""

GRID_MAP_SQL = f"""
SELECT local_date, cells_per_degree, CAST(floor(lat * cells_per_degree) AS INTEGER) AS cell_y,
       CAST(floor(lon * cells_per_degree) AS INTEGER) AS cell_x, count(*) AS n_sites,
       avg(v) AS mean_pm25, max(v) AS max_pm25
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM ({DAILY_PM25_ROWS}) WHERE {HAS_VALID_COORDS})
GROUP BY ALL"""

SMOG_EVENTS_SQL = f"""
WITH RECURSIVE marks AS (
    SELECT *, dense_rank() OVER (ORDER BY d, y, x) AS id
    FROM (SELECT lat, lon, CAST(ts_local AS DATE) AS d, CAST(floor(lat * 8) AS INTEGER) AS y,
                 CAST(floor(lon * 8) AS INTEGER) AS x
          FROM warehouse_readings WHERE aqi IN (4, 5) AND {HAS_VALID_COORDS})),
nodes AS (SELECT DISTINCT id, d, y, x FROM marks),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b
    ON b.d BETWEEN a.d - 1 AND a.d + 1 AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
{_COMPONENT_LABELS_CTE}
SELECT min(d) AS first_date, arg_min(y, id) AS cell_y, arg_min(x, id) AS cell_x,
       max(d) AS last_date, count(DISTINCT id) AS n_spots, count(DISTINCT (lat, lon)) AS n_sites,
       count(*) AS n_readings
FROM marks JOIN labels USING (id) GROUP BY label"""

SITE_MATCHES_SQL = f"""
WITH sites AS (SELECT lat, lon, count(*) AS n_readings FROM warehouse_readings GROUP BY ALL),
matches AS (
    SELECT a.lat, a.lon, count(*) OVER site AS n, location_id,
           CASE WHEN a.lat = b.lat AND a.lon = b.lon THEN 'exact' ELSE 'near' END AS kind
    FROM (FROM sites WHERE {HAS_VALID_COORDS}) a JOIN (FROM locations WHERE {HAS_VALID_COORDS}) b ON {_HAVERSINE_KM} <= 0.1
    WINDOW site AS (PARTITION BY a.lat, a.lon)
    QUALIFY row_number() OVER (site ORDER BY round({_HAVERSINE_KM}, 6), location_id) = 1)
SELECT lat, lon, n_readings, coalesce(n, 0) AS n_candidates, location_id,
       coalesce(kind, 'none') AS match_kind
FROM sites LEFT JOIN matches USING (lat, lon)"""

LOCATION_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT location_id AS id, lat, lon FROM locations),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM (FROM nodes WHERE {HAS_VALID_COORDS}) a JOIN (FROM nodes WHERE {HAS_VALID_COORDS}) b ON {_HAVERSINE_KM} <= 0.5),
{_COMPONENT_LABELS_CTE}
SELECT id AS location_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM labels"""

NEAREST_SITES_SQL = f"""
WITH sites AS (SELECT DISTINCT lat, lon FROM warehouse_readings WHERE {HAS_VALID_COORDS}),
hourly AS ({HOURLY_PM25_ROWS}),
pairs AS (
    SELECT a.lat, a.lon,
           CAST(row_number() OVER (PARTITION BY a.lat, a.lon ORDER BY round({_HAVERSINE_KM}, 6), b.lat, b.lon)
                AS INTEGER) AS place,
           b.lat AS other_lat, b.lon AS other_lon, {_HAVERSINE_KM} AS distance_km
    FROM sites a JOIN sites b ON (a.lat, a.lon) <> (b.lat, b.lon) QUALIFY place <= 3)
SELECT pairs.*, count(o.v) AS n_shared_hours, avg(abs(h.v - o.v)) AS mean_abs_difference
FROM pairs LEFT JOIN hourly h USING (lat, lon)
LEFT JOIN hourly o ON o.lat = other_lat AND o.lon = other_lon AND o.hour_start = h.hour_start
GROUP BY ALL"""

IMPUTED_VALUES_SQL = f"""
WITH hourly AS (SELECT * REPLACE (ln(1 + v) AS v) FROM ({HOURLY_PM25_ROWS})),
fits AS (
    SELECT p.lat, p.lon, other_lat, other_lon, avg(h.v - o.v) AS shift,
           1 / (var_pop(h.v - o.v) + 1e-6) AS weight, min(h.hour_start) AS since,
           max(h.hour_start) AS until
    FROM ({NEAREST_SITES_SQL}) p JOIN hourly h USING (lat, lon)
    JOIN hourly o ON o.lat = other_lat AND o.lon = other_lon AND o.hour_start = h.hour_start
    WHERE n_shared_hours >= 24 GROUP BY ALL)
SELECT f.lat, f.lon, o.hour_start, count(*) AS n_stand_ins,
       greatest(exp(weighted_avg(o.v + shift, weight)) - 1, 0) AS pm25
FROM fits f JOIN hourly o ON o.lat = other_lat AND o.lon = other_lon
ANTI JOIN hourly h ON h.lat = f.lat AND h.lon = f.lon AND h.hour_start = o.hour_start
WHERE o.hour_start BETWEEN since AND until GROUP BY ALL"""

NEIGHBOUR_CHECK_SQL = f"""
WITH days AS (SELECT * FROM ({DAILY_PM25_ROWS}) WHERE {HAS_VALID_COORDS})
SELECT a.lat, a.lon, a.local_date, a.v AS own_pm25, count(b.v) AS n_neighbours,
       weighted_avg(b.v, pow(greatest({_HAVERSINE_KM}, 0.1), -2)) AS estimate_pm25,
       a.v / nullif(estimate_pm25, 0) AS ratio
FROM days a LEFT JOIN days b
    ON a.local_date = b.local_date AND (a.lat, a.lon) <> (b.lat, b.lon) AND {_HAVERSINE_KM} <= 25
GROUP BY 1, 2, 3, 4"""

TRAVEL_LAGS_SQL = f"""
WITH levels AS (
    SELECT CAST(floor(lat * 4) AS INTEGER) AS y, CAST(floor(lon * 4) AS INTEGER) AS x, hour,
           ln(1 + avg(value)) AS level
    FROM (SELECT lat, lon, date_trunc('hour', ts_local) AS hour, avg({valid_or_null("pm25_ugm3")}) AS value
          FROM warehouse_readings WHERE {HAS_VALID_COORDS} GROUP BY ALL HAVING value IS NOT NULL)
    GROUP BY ALL),
trials AS (
    SELECT a.y AS cell_y, a.x AS cell_x, b.y AS other_y, b.x AS other_x,
           CAST(lag AS INTEGER) AS lag_hours, count(*) AS n_hours,
           corr(a.level, b.level) AS correlation
    FROM (SELECT *, unnest(range(-12, 13)) AS lag FROM levels) a
    JOIN levels b ON b.hour = a.hour + to_hours(lag)
    WHERE (b.y, b.x) > (a.y, a.x) AND b.y - a.y <= 4 AND abs(b.x - a.x) <= 4
    GROUP BY ALL
    HAVING n_hours >= 72 AND least(max(a.level) - min(a.level), max(b.level) - min(b.level)) > 1e-9)
SELECT DISTINCT ON (cell_y, cell_x, other_y, other_x) * FROM trials
QUALIFY correlation >= max(correlation) OVER (PARTITION BY cell_y, cell_x, other_y, other_x) - 1e-9
ORDER BY lag_hours"""
