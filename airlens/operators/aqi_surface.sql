-- AQI per pollutant at map points every eighth of a degree, from the stations within 100 km over the 24 hours before 2026-07-01 00:00 UTC.
WITH stations AS (
  SELECT pollutant, lat AS y, lon AS x, avg(aqi) AS v FROM clean_readings
  WHERE ts > TIMESTAMP '2026-06-30 00:00:00' AND pollutant IS NOT NULL AND aqi IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
),
-- Two degrees of longitude are more than 100 km up to 63 degrees north.
near AS (
  SELECT pollutant, v, y, x, i / 8 AS lat, j / 8 AS lon FROM (
    SELECT *, unnest(range(floor(y * 8)::BIGINT - 8, floor(y * 8)::BIGINT + 10)) AS i FROM stations),
    LATERAL (SELECT unnest(range(floor(x * 8)::BIGINT - 17, floor(x * 8)::BIGINT + 19)) AS j)
),
far AS (
  SELECT *, 2 * 6371 * asin(sqrt(sin(radians(lat - y) / 2) ** 2 + cos(radians(lat)) * cos(radians(y)) * sin(radians(lon - x) / 2) ** 2)) AS km FROM near
)
SELECT pollutant, lat, lon, count(*) AS n_stations,
       coalesce(avg(v) FILTER (WHERE km < 0.001), sum(v / km ** 2) FILTER (WHERE km >= 0.001) / sum(1 / km ** 2) FILTER (WHERE km >= 0.001)) AS est_aqi
FROM far WHERE km <= 100 GROUP BY ALL
