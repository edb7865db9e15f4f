-- Groups of rows equal in every column but the id, with the least id and the others.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
)
SELECT min(reading_id) AS first_id, count(*) AS n_copies, list_sort(list(reading_id))[2:] AS other_ids
FROM r GROUP BY ts, city, state, lat, lon, pollutant, aqi, category HAVING count(*) >= 2
