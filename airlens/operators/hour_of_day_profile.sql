-- Mean AQI per UTC hour of day and pollutant over all readings with a timestamp.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, pollutant, count(*) AS n_readings, count(aqi) AS n_valid, avg(aqi) AS avg_aqi
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
