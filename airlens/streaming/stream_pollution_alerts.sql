-- City hours whose mean AQI is above 100 over every reading with a timestamp, city and AQI
-- (the stream's result when no row arrives more than 48 hours behind the newest one).
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT city, date_trunc('hour', ts) AS hour_start, avg(aqi) AS avg_aqi, count(*) AS n_readings
FROM r WHERE ts IS NOT NULL AND city IS NOT NULL AND aqi IS NOT NULL
GROUP BY 1, 2 HAVING avg(aqi) > 100
