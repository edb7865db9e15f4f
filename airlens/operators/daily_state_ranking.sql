-- For each UTC day, the ten states with the highest mean AQI of that day.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
d AS (SELECT CAST(ts AS DATE) AS day, state, count(*) AS n_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi
      FROM r WHERE ts IS NOT NULL AND aqi IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY avg_aqi DESC, state ASC NULLS LAST) AS INTEGER) AS rank FROM d)
SELECT day, rank, state, n_readings, avg_aqi, max_aqi, min_aqi FROM k WHERE rank <= 10
