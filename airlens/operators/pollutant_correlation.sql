-- Per two pollutants: correlation of their hourly means at the same station.
WITH hourly AS (
  SELECT lat, lon, pollutant, date_trunc('hour', ts) AS hour, avg(aqi) AS v FROM clean_readings
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND pollutant IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL
)
SELECT a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS n_hours, avg(a.v) AS avg_a, avg(b.v) AS avg_b,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM hourly a JOIN hourly b ON a.lat = b.lat AND a.lon = b.lon AND a.hour = b.hour AND a.pollutant < b.pollutant
GROUP BY ALL
