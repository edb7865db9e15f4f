-- Runs of consecutive UTC hours in which a city's hourly mean AQI stays above 100.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
hourly AS (SELECT city, date_trunc('hour', ts) AS hour, avg(aqi) AS hour_avg, count(*) AS n
           FROM r WHERE ts IS NOT NULL AND city IS NOT NULL AND aqi IS NOT NULL GROUP BY 1, 2
           HAVING avg(aqi) > 100),
runs AS (SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY city ORDER BY hour) AS run FROM hourly)
SELECT city, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS n_hours,
       max(hour_avg) AS peak_avg_aqi, sum(n) AS n_readings
FROM runs GROUP BY city, run
