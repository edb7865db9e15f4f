-- One row of headline figures over the 24-hour window.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
a AS (SELECT avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) AS n_readings,
             count(DISTINCT city) AS n_cities, count(DISTINCT state) AS n_states FROM w)
SELECT *, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN 'Unknown' WHEN avg_aqi <= 50 THEN 'Good' WHEN avg_aqi <= 100 THEN 'Moderate' WHEN avg_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN avg_aqi <= 200 THEN 'Unhealthy' WHEN avg_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN '#808080' WHEN avg_aqi <= 50 THEN '#00E400' WHEN avg_aqi <= 100 THEN '#FFFF00' WHEN avg_aqi <= 150 THEN '#FF7E00' WHEN avg_aqi <= 200 THEN '#FF0000' WHEN avg_aqi <= 300 THEN '#8F3F97' ELSE '#7E0023' END AS band_color, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN '⚪' WHEN avg_aqi <= 50 THEN '🟢' WHEN avg_aqi <= 100 THEN '🟡' WHEN avg_aqi <= 150 THEN '🟠' WHEN avg_aqi <= 200 THEN '🔴' WHEN avg_aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji FROM a
