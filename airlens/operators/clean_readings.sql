-- Readings without re-sent copies, with one spelling for each name and nulls for missing-value codes.
WITH kept AS (
  SELECT min(id) AS reading_id, timezone('UTC', fecha) AS ts, nullif(aqi, -999) AS aqi,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS y,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS x,
         nullif(regexp_replace(nfc_normalize(ciudad), '^\s+|\s+$', '', 'g'), '') AS city0,
         nullif(regexp_replace(nfc_normalize(estado), '^\s+|\s+$', '', 'g'), '') AS state0,
         nullif(regexp_replace(nfc_normalize(contaminante), '^\s+|\s+$', '', 'g'), '') AS pollutant0,
         nullif(regexp_replace(nfc_normalize(categoria), '^\s+|\s+$', '', 'g'), '') AS category0
  FROM mediciones GROUP BY fecha, ciudad, estado, y, x, contaminante, mediciones.aqi, categoria
),
cities AS (SELECT lower(city0) AS k, city0 AS city FROM kept WHERE city0 IS NOT NULL GROUP BY city0
  QUALIFY row_number() OVER (PARTITION BY lower(city0) ORDER BY count(*) DESC, city0) = 1),
states AS (SELECT lower(state0) AS k, state0 AS state FROM kept WHERE state0 IS NOT NULL GROUP BY state0
  QUALIFY row_number() OVER (PARTITION BY lower(state0) ORDER BY count(*) DESC, state0) = 1),
pollutants AS (SELECT lower(pollutant0) AS k, pollutant0 AS pollutant FROM kept WHERE pollutant0 IS NOT NULL GROUP BY pollutant0
  QUALIFY row_number() OVER (PARTITION BY lower(pollutant0) ORDER BY count(*) DESC, pollutant0) = 1),
categories AS (SELECT lower(category0) AS k, category0 AS category FROM kept WHERE category0 IS NOT NULL GROUP BY category0
  QUALIFY row_number() OVER (PARTITION BY lower(category0) ORDER BY count(*) DESC, category0) = 1)
SELECT reading_id, ts, city, state,
       CASE WHEN y = 0 AND x = 0 THEN NULL ELSE y END AS lat,
       CASE WHEN y = 0 AND x = 0 THEN NULL ELSE x END AS lon,
       pollutant, aqi, category
FROM kept
LEFT JOIN cities ON cities.k = lower(city0)
LEFT JOIN states ON states.k = lower(state0)
LEFT JOIN pollutants ON pollutants.k = lower(pollutant0)
LEFT JOIN categories ON categories.k = lower(category0)
