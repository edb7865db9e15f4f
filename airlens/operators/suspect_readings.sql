-- Readings that differ from the median of their station's surrounding 12 hours by more than ten times its median deviation.
WITH r AS (
  SELECT * FROM clean_readings
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND pollutant IS NOT NULL AND aqi IS NOT NULL
),
near AS (
  SELECT *, list(aqi) OVER (PARTITION BY lat, lon, pollutant ORDER BY ts
    RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING) AS a FROM r
),
expected AS (SELECT *, list_aggregate(a, 'median')::DOUBLE AS expected_aqi FROM near WHERE len(a) >= 5),
judged AS (SELECT *, list_aggregate([abs(x - expected_aqi) FOR x IN a], 'median')::DOUBLE AS spread FROM expected)
SELECT reading_id, ts, city, lat, lon, pollutant, aqi, expected_aqi, spread
FROM judged WHERE abs(aqi - expected_aqi) > 10 * spread
