-- Readings dated after 2026-07-01 00:00 UTC, with hours ahead.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT reading_id, ts, city, state, pollutant, aqi,
       (epoch_us(ts) - epoch_us(TIMESTAMP '2026-07-01 00:00:00')) / 3600000000.0 AS hours_ahead
FROM r WHERE ts > TIMESTAMP '2026-07-01 00:00:00'
