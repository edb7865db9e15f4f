-- The 20 newest window rows, time to the minute, with band emoji.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
SELECT reading_id, strftime(ts, '%Y-%m-%d %H:%M') AS ts_label, city, state, pollutant, aqi, category,
       CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN '⚪' WHEN aqi <= 50 THEN '🟢' WHEN aqi <= 100 THEN '🟡' WHEN aqi <= 150 THEN '🟠' WHEN aqi <= 200 THEN '🔴' WHEN aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji
FROM w ORDER BY ts DESC, reading_id DESC LIMIT 20
