-- Per city: mean AQI over the 24 hours before 2026-07-01 00:00 UTC (no upper bound) and over the 24 hours before that.
WITH r AS (
  SELECT timezone('UTC', fecha) AS ts, ciudad AS city, nullif(aqi, -999) AS aqi FROM mediciones
)
SELECT city,
       avg(aqi) FILTER (WHERE ts > TIMESTAMP '2026-06-30 00:00:00') AS avg_aqi_now,
       count(*) FILTER (WHERE ts > TIMESTAMP '2026-06-30 00:00:00') AS n_now,
       avg(aqi) FILTER (WHERE ts <= TIMESTAMP '2026-06-30 00:00:00') AS avg_aqi_before,
       count(*) FILTER (WHERE ts <= TIMESTAMP '2026-06-30 00:00:00') AS n_before,
       avg(aqi) FILTER (WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
         - avg(aqi) FILTER (WHERE ts <= TIMESTAMP '2026-06-30 00:00:00') AS change
FROM r WHERE ts > TIMESTAMP '2026-06-29 00:00:00' AND city IS NOT NULL
GROUP BY city
ORDER BY change DESC NULLS LAST, city
