-- Names stored in several spellings that differ only by case, surrounding space or Unicode form.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
t AS (
  SELECT 'city' AS "column", city AS text FROM r UNION ALL
  SELECT 'state', state FROM r UNION ALL
  SELECT 'pollutant', pollutant FROM r UNION ALL
  SELECT 'category', category FROM r)
SELECT "column", regexp_replace(lower(nfc_normalize(text)), '^\s+|\s+$', '', 'g') AS key,
       list_sort(list(DISTINCT text)) AS variants, count(*) AS n_readings
FROM t WHERE text IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT text) >= 2
