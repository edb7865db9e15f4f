-- Count and share of each stored category; the divisor counts null categories too.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
SELECT category, count(*) AS n_readings, count(*) / (SELECT count(*) FROM w) * 100.0 AS pct
FROM w WHERE category IS NOT NULL GROUP BY category ORDER BY n_readings DESC, category ASC
