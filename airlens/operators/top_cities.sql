-- The ten cities with the highest mean AQI (null means last), with the emoji of each mean.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
c AS (SELECT city, avg(aqi) AS avg_aqi FROM w WHERE city IS NOT NULL GROUP BY city)
SELECT city, avg_aqi, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN '⚪' WHEN avg_aqi <= 50 THEN '🟢' WHEN avg_aqi <= 100 THEN '🟡' WHEN avg_aqi <= 150 THEN '🟠' WHEN avg_aqi <= 200 THEN '🔴' WHEN avg_aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji FROM c ORDER BY avg_aqi DESC NULLS LAST, city ASC LIMIT 10
