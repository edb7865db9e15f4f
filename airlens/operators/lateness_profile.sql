-- Lateness of each reading behind the newest reading of lower id, in whole hours.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
t AS (SELECT ts, max(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM r WHERE ts IS NOT NULL)
SELECT CAST(floor(greatest(coalesce(epoch_us(newest) - epoch_us(ts), 0), 0) / 3600000000) AS BIGINT) AS lateness_hours,
       count(*) AS n_readings
FROM t GROUP BY 1
