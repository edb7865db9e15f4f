-- Every reading with the band label, colour and emoji of its AQI.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT *, CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN 'Unknown' WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate' WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy' WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band, CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN '#808080' WHEN aqi <= 50 THEN '#00E400' WHEN aqi <= 100 THEN '#FFFF00' WHEN aqi <= 150 THEN '#FF7E00' WHEN aqi <= 200 THEN '#FF0000' WHEN aqi <= 300 THEN '#8F3F97' ELSE '#7E0023' END AS band_color, CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN '⚪' WHEN aqi <= 50 THEN '🟢' WHEN aqi <= 100 THEN '🟡' WHEN aqi <= 150 THEN '🟠' WHEN aqi <= 200 THEN '🔴' WHEN aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji FROM r
