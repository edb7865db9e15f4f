-- Row count per UTC hour of day over the window.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n_readings FROM w GROUP BY 1 ORDER BY 1
