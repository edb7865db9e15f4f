-- Distinct non-null states and pollutants of the last 48 hours.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-29 00:00:00')
SELECT * FROM (
  SELECT DISTINCT 'state' AS dimension, state AS value FROM w WHERE state IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pollutant', pollutant FROM w WHERE pollutant IS NOT NULL)
ORDER BY dimension, value
