-- Hourly series tagged with the highest guide level (50, 100, 150) its mean strictly exceeds.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
s AS (SELECT date_trunc('hour', ts) AS hour_start, pollutant, avg(aqi) AS avg_aqi, count(*) AS n_readings
      FROM w GROUP BY 1, 2)
SELECT *, CASE WHEN avg_aqi > 150 THEN 150 WHEN avg_aqi > 100 THEN 100 WHEN avg_aqi > 50 THEN 50 END AS level_exceeded
FROM s ORDER BY hour_start, pollutant NULLS LAST
