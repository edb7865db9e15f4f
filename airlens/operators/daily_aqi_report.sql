-- Per city and UTC day: the worst pollutant's mean AQI, that pollutant, the readings and the band.
WITH means AS (
  SELECT city, ts::DATE AS day, pollutant, avg(aqi) AS mean, count(*) AS n FROM clean_readings
  WHERE ts IS NOT NULL AND city IS NOT NULL AND pollutant IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT city, day, mean AS day_aqi, pollutant AS main_pollutant, (sum(n) OVER (PARTITION BY city, day))::BIGINT AS n_readings
  FROM means QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY mean DESC, pollutant) = 1
)
SELECT *,
       CASE WHEN day_aqi <= 50 THEN 'Good' WHEN day_aqi <= 100 THEN 'Moderate' WHEN day_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN day_aqi <= 200 THEN 'Unhealthy' WHEN day_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band,
       CASE WHEN day_aqi <= 50 THEN '#00E400' WHEN day_aqi <= 100 THEN '#FFFF00' WHEN day_aqi <= 150 THEN '#FF7E00'
            WHEN day_aqi <= 200 THEN '#FF0000' WHEN day_aqi <= 300 THEN '#8F3F97' ELSE '#7E0023' END AS band_color,
       CASE WHEN day_aqi <= 50 THEN '🟢' WHEN day_aqi <= 100 THEN '🟡' WHEN day_aqi <= 150 THEN '🟠'
            WHEN day_aqi <= 200 THEN '🔴' WHEN day_aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji
FROM days
