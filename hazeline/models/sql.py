"""DuckDB SQL for pollutant correlations, the only model expressible in plain SQL."""

from hazeline.operators.sql import valid_or_null
from hazeline.reports.sql import UNPIVOTED_ROWS

POLLUTANT_CORRELATIONS_SQL = f"""
SELECT lat, lon, pollutant_a, pollutant_b, count(x) AS n_pairs,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(x, y) END AS correlation
FROM (SELECT lat, lon, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
             {valid_or_null("a.v")} + 0 * {valid_or_null("b.v")} AS x, {valid_or_null("b.v")} + 0 * {valid_or_null("a.v")} AS y
      FROM ({UNPIVOTED_ROWS}) a JOIN ({UNPIVOTED_ROWS}) b USING (ts_local, lat, lon)
      WHERE a.position < b.position)
GROUP BY 1, 2, 3, 4"""
