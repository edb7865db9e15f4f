-- Row counts before and after the (unset) filters, and the status.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
c AS (SELECT count(*) AS window_rows, count(*) AS filtered_rows FROM w)
SELECT *, CASE WHEN window_rows = 0 THEN 'no_data' WHEN filtered_rows = 0 THEN 'no_match' ELSE 'ok' END AS status FROM c
