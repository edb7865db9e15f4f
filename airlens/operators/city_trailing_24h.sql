-- Per city and whole UTC hour h: rows in (h - 24h, h], their mean and max AQI.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
h AS (SELECT unnest(generate_series(
          (SELECT date_trunc('hour', min(ts)) FROM r),
          (SELECT date_trunc('hour', max(ts)) + INTERVAL 24 HOUR FROM r),
          INTERVAL 1 HOUR)) AS hour_end)
SELECT r.city, h.hour_end, count(*) AS n_readings, avg(r.aqi) AS avg_aqi, max(r.aqi) AS max_aqi
FROM h JOIN r ON r.ts > h.hour_end - INTERVAL 24 HOUR AND r.ts <= h.hour_end
WHERE r.city IS NOT NULL GROUP BY 1, 2
