-- Headline metrics for every state and pollutant filter choice (null meaning all) over the window.
WITH r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones
),
w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
s AS (SELECT DISTINCT state AS sf FROM w WHERE state IS NOT NULL UNION ALL SELECT NULL),
p AS (SELECT DISTINCT pollutant AS pf FROM w WHERE pollutant IS NOT NULL UNION ALL SELECT NULL)
SELECT sf AS state_filter, pf AS pollutant_filter, avg(w.aqi) AS avg_aqi, max(w.aqi) AS max_aqi,
       count(*) AS n_readings, count(DISTINCT w.city) AS n_cities, count(DISTINCT w.state) AS n_states
FROM s CROSS JOIN p JOIN w ON (sf IS NULL OR w.state = sf) AND (pf IS NULL OR w.pollutant = pf)
GROUP BY 1, 2
