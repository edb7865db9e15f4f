-- Per station and pollutant: its hourly means against those of the city's other stations in the same hours.
WITH hourly AS (
  SELECT city, state, lat, lon, pollutant, date_trunc('hour', ts) AS hour, avg(aqi) AS v FROM clean_readings
  WHERE ts IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND pollutant IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT a.city, a.state, a.lat, a.lon, a.pollutant, a.hour, any_value(a.v) AS own, avg(b.v) AS others
  FROM hourly a JOIN hourly b ON a.city = b.city AND a.state = b.state AND a.pollutant = b.pollutant AND a.hour = b.hour
    AND (a.lat <> b.lat OR a.lon <> b.lon)
  GROUP BY ALL
)
SELECT city, state, lat, lon, pollutant, count(*) AS n_hours, avg(own) AS station_avg, avg(others) AS others_avg
FROM compared GROUP BY ALL
