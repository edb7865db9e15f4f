-- Hourly mean AQI and row count per pollutant over every reading with a timestamp
-- (the stream's result when no row arrives more than 48 hours behind the newest one).
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT date_trunc('hour', ts) AS hour_start, pollutant, avg(aqi) AS avg_aqi, count(*) AS n_readings
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
