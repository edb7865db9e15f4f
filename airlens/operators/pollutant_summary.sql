-- Per pollutant: count, mean and max of non-null AQI over the window, in name order.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
SELECT pollutant, count(*) AS n_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM w WHERE aqi IS NOT NULL GROUP BY pollutant ORDER BY pollutant ASC NULLS LAST
