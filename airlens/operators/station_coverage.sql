-- Per station: hourly readings of each pollutant that arrived in the 24 hours before 2026-07-01 00:00 UTC, of those expected.
WITH r AS (
  SELECT id, timezone('UTC', fecha) AS ts, ciudad AS city, latitud AS lat, longitud AS lon, lower(trim(contaminante)) AS name
  FROM mediciones
),
rows_ AS (
  SELECT * FROM r WHERE ts < TIMESTAMP '2026-07-01 00:00:00' AND name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)
)
SELECT lat, lon, max_by(city, (ts, id)) FILTER (WHERE city IS NOT NULL) AS city, 24 * count(DISTINCT name) AS n_expected,
       count(DISTINCT (date_trunc('hour', ts), name)) FILTER (WHERE ts >= TIMESTAMP '2026-06-30 00:00:00') AS n_arrived,
       n_arrived / n_expected AS coverage, max(ts) AS last_seen
FROM rows_ GROUP BY lat, lon
