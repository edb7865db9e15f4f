-- Window status and headline metrics of every logged request over (requested_at - hours, requested_at].
WITH r AS (
  SELECT timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state, contaminante AS pollutant, aqi
  FROM mediciones WHERE fecha IS NOT NULL
),
q AS (
  SELECT request_id, timezone('UTC', requested_at) AS as_of, coalesce(hours, 24) AS hours,
         CASE WHEN state IS NULL OR state = 'Todos' THEN NULL ELSE state END AS sf,
         CASE WHEN pollutant IS NULL OR pollutant = 'Todos' THEN NULL ELSE pollutant END AS pf
  FROM panel_requests
),
j AS (
  SELECT q.request_id, q.hours, r.ts, r.city, r.state, r.aqi,
         coalesce((q.sf IS NULL OR r.state = q.sf) AND (q.pf IS NULL OR r.pollutant = q.pf), false) AS m
  FROM q LEFT JOIN r ON q.hours >= 1 AND r.ts > q.as_of - q.hours * INTERVAL 1 HOUR AND r.ts <= q.as_of
),
a AS (
  SELECT request_id, min(hours) AS hours, count(ts) AS window_rows, count(ts) FILTER (WHERE m) AS filtered_rows,
         avg(aqi) FILTER (WHERE m) AS avg_aqi, max(aqi) FILTER (WHERE m) AS max_aqi,
         count(DISTINCT city) FILTER (WHERE m) AS n_cities, count(DISTINCT state) FILTER (WHERE m) AS n_states
  FROM j GROUP BY request_id
)
SELECT request_id,
       CASE WHEN hours < 1 THEN 'invalid' WHEN window_rows = 0 THEN 'no_data'
            WHEN filtered_rows = 0 THEN 'no_match' ELSE 'ok' END AS status,
       window_rows, filtered_rows, avg_aqi, max_aqi, n_cities, n_states
FROM a
