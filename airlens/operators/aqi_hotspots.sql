-- Mean AQI per quarter-degree cell and the Getis-Ord Gi* score of each cell with its neighbours.
WITH cells AS (
  SELECT floor(lat * 4) AS y, floor(lon * 4) AS x, count(*) AS n_readings, avg(aqi) AS avg_aqi FROM clean_readings
  WHERE aqi IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
),
whole AS (SELECT count(*) AS n, avg(avg_aqi) AS m, stddev_pop(avg_aqi) AS s FROM cells),
areas AS (
  SELECT a.y, a.x, any_value(a.n_readings) AS n_readings, any_value(a.avg_aqi) AS avg_aqi, count(*) AS w, sum(b.avg_aqi) AS t
  FROM cells a JOIN cells b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1 GROUP BY ALL
)
SELECT y / 4 AS cell_lat, x / 4 AS cell_lon, n_readings, avg_aqi,
       CASE WHEN n > 1 AND s > 0 AND n > w THEN (t - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM areas, whole
