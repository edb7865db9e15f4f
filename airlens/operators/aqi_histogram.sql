-- Counts of non-null AQI in 30 equal-width half-open bins from the least value.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
v AS (SELECT aqi FROM w WHERE aqi IS NOT NULL),
b AS (SELECT min(aqi) AS lo, (max(aqi) - min(aqi) + 30) // 30 AS width FROM v)
SELECT CAST(lo + ((aqi - lo) // width) * width AS INTEGER) AS bin_start,
       CAST(lo + ((aqi - lo) // width) * width + width AS INTEGER) AS bin_end,
       count(*) AS n_readings
FROM v, b GROUP BY 1, 2 ORDER BY bin_start
