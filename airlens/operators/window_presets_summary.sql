-- State summaries for the 1, 3, 6, 12, 24 and 48-hour windows before 2026-07-01 00:00 UTC.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
p AS (SELECT * FROM (VALUES (1), (3), (6), (12), (24), (48)) t(hours))
SELECT CAST(p.hours AS INTEGER) AS hours, state, count(*) AS n_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi
FROM p JOIN r ON r.ts > TIMESTAMP '2026-07-01 00:00:00' - p.hours * INTERVAL 1 HOUR
WHERE r.aqi IS NOT NULL GROUP BY 1, 2
