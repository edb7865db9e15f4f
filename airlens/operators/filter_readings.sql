-- Readings strictly after the 24-hour cutoff before 2026-07-01 00:00 UTC; no upper bound.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'
