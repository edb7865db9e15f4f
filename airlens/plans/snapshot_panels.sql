-- Rows of each of the fourteen panels for 2026-07-01 00:00 UTC, 24 hours, no filters:
-- the count of each panel query's own result.
SELECT 'headline_metrics' AS panel, count(*) AS n_rows FROM (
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
) AS headline_metrics_rows
UNION ALL
SELECT 'city_snapshot' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
    s AS (
      SELECT city,
        arg_max(reading_id, row(ts, reading_id)) FILTER (WHERE reading_id IS NOT NULL) AS reading_id,
        max(ts) AS ts,
        arg_max(state, row(ts, reading_id)) FILTER (WHERE state IS NOT NULL) AS state,
        arg_max(lat, row(ts, reading_id)) FILTER (WHERE lat IS NOT NULL) AS lat,
        arg_max(lon, row(ts, reading_id)) FILTER (WHERE lon IS NOT NULL) AS lon,
        arg_max(pollutant, row(ts, reading_id)) FILTER (WHERE pollutant IS NOT NULL) AS pollutant,
        arg_max(aqi, row(ts, reading_id)) FILTER (WHERE aqi IS NOT NULL) AS aqi,
        arg_max(category, row(ts, reading_id)) FILTER (WHERE category IS NOT NULL) AS category
      FROM w WHERE city IS NOT NULL GROUP BY city)
    SELECT *, CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN 'Unknown' WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate' WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy' WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band, CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN '#808080' WHEN aqi <= 50 THEN '#00E400' WHEN aqi <= 100 THEN '#FFFF00' WHEN aqi <= 150 THEN '#FF7E00' WHEN aqi <= 200 THEN '#FF0000' WHEN aqi <= 300 THEN '#8F3F97' ELSE '#7E0023' END AS band_color, CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN '⚪' WHEN aqi <= 50 THEN '🟢' WHEN aqi <= 100 THEN '🟡' WHEN aqi <= 150 THEN '🟠' WHEN aqi <= 200 THEN '🔴' WHEN aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji FROM s ORDER BY city
) AS city_snapshot_rows
UNION ALL
SELECT 'aqi_histogram' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
    v AS (SELECT aqi FROM w WHERE aqi IS NOT NULL),
    b AS (SELECT min(aqi) AS lo, (max(aqi) - min(aqi) + 30) // 30 AS width FROM v)
    SELECT CAST(lo + ((aqi - lo) // width) * width AS INTEGER) AS bin_start,
           CAST(lo + ((aqi - lo) // width) * width + width AS INTEGER) AS bin_end,
           count(*) AS n_readings
    FROM v, b GROUP BY 1, 2 ORDER BY bin_start
) AS aqi_histogram_rows
UNION ALL
SELECT 'category_share' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT category, count(*) AS n_readings, count(*) / (SELECT count(*) FROM w) * 100.0 AS pct
    FROM w WHERE category IS NOT NULL GROUP BY category ORDER BY n_readings DESC, category ASC
) AS category_share_rows
UNION ALL
SELECT 'hour_of_day_counts' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n_readings FROM w GROUP BY 1 ORDER BY 1
) AS hour_of_day_counts_rows
UNION ALL
SELECT 'pollutant_profile' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
    p AS (SELECT pollutant, avg(aqi) AS avg_aqi, count(*) AS n_readings, max(ts) AS last_seen
          FROM w WHERE pollutant IS NOT NULL GROUP BY pollutant)
    SELECT *, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN 'Unknown' WHEN avg_aqi <= 50 THEN 'Good' WHEN avg_aqi <= 100 THEN 'Moderate' WHEN avg_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN avg_aqi <= 200 THEN 'Unhealthy' WHEN avg_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS band, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN '#808080' WHEN avg_aqi <= 50 THEN '#00E400' WHEN avg_aqi <= 100 THEN '#FFFF00' WHEN avg_aqi <= 150 THEN '#FF7E00' WHEN avg_aqi <= 200 THEN '#FF0000' WHEN avg_aqi <= 300 THEN '#8F3F97' ELSE '#7E0023' END AS band_color, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN '⚪' WHEN avg_aqi <= 50 THEN '🟢' WHEN avg_aqi <= 100 THEN '🟡' WHEN avg_aqi <= 150 THEN '🟠' WHEN avg_aqi <= 200 THEN '🔴' WHEN avg_aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji
    FROM p ORDER BY last_seen DESC, pollutant ASC
) AS pollutant_profile_rows
UNION ALL
SELECT 'series_options' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT DISTINCT pollutant FROM w WHERE pollutant IS NOT NULL ORDER BY pollutant
) AS series_options_rows
UNION ALL
SELECT 'top_cities' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
    c AS (SELECT city, avg(aqi) AS avg_aqi FROM w WHERE city IS NOT NULL GROUP BY city)
    SELECT city, avg_aqi, CASE WHEN avg_aqi IS NULL OR isnan(CAST(avg_aqi AS DOUBLE)) THEN '⚪' WHEN avg_aqi <= 50 THEN '🟢' WHEN avg_aqi <= 100 THEN '🟡' WHEN avg_aqi <= 150 THEN '🟠' WHEN avg_aqi <= 200 THEN '🔴' WHEN avg_aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji FROM c ORDER BY avg_aqi DESC NULLS LAST, city ASC LIMIT 10
) AS top_cities_rows
UNION ALL
SELECT 'recent_readings' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT reading_id, strftime(ts, '%Y-%m-%d %H:%M') AS ts_label, city, state, pollutant, aqi, category,
           CASE WHEN aqi IS NULL OR isnan(CAST(aqi AS DOUBLE)) THEN '⚪' WHEN aqi <= 50 THEN '🟢' WHEN aqi <= 100 THEN '🟡' WHEN aqi <= 150 THEN '🟠' WHEN aqi <= 200 THEN '🔴' WHEN aqi <= 300 THEN '🟣' ELSE '🟤' END AS band_emoji
    FROM w ORDER BY ts DESC, reading_id DESC LIMIT 20
) AS recent_readings_rows
UNION ALL
SELECT 'state_summary' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT state, count(*) AS n_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi
    FROM w WHERE aqi IS NOT NULL GROUP BY state ORDER BY avg_aqi DESC, state ASC NULLS LAST
) AS state_summary_rows
UNION ALL
SELECT 'pollutant_summary' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT pollutant, count(*) AS n_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
    FROM w WHERE aqi IS NOT NULL GROUP BY pollutant ORDER BY pollutant ASC NULLS LAST
) AS pollutant_summary_rows
UNION ALL
SELECT 'top_states' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT state, count(*) AS n_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi
    FROM w WHERE aqi IS NOT NULL GROUP BY state ORDER BY avg_aqi DESC, state ASC NULLS LAST LIMIT 10
) AS top_states_rows
UNION ALL
SELECT 'hourly_series' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00')
    SELECT date_trunc('hour', ts) AS hour_start, pollutant, avg(aqi) AS avg_aqi, count(*) AS n_readings
    FROM w GROUP BY 1, 2 ORDER BY hour_start, pollutant NULLS LAST
) AS hourly_series_rows
UNION ALL
SELECT 'window_status' AS panel, count(*) AS n_rows FROM (
    WITH r AS (
      SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
             CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
             CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
             contaminante AS pollutant, aqi, categoria AS category
      FROM mediciones
    ), w AS (SELECT * FROM r WHERE ts > TIMESTAMP '2026-06-30 00:00:00'),
    c AS (SELECT count(*) AS window_rows, count(*) AS filtered_rows FROM w)
    SELECT *, CASE WHEN window_rows = 0 THEN 'no_data' WHEN filtered_rows = 0 THEN 'no_match' ELSE 'ok' END AS status FROM c
) AS window_status_rows
