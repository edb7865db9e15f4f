-- The readings table after upserting the landing rows by id, the newest receipt winning.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(id, '\s*([+-]?[0-9]+)\s*')
         THEN TRY_CAST(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS reading_id,
    CASE WHEN regexp_full_match(fecha, '([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.([0-9]+))?)?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?')
         THEN TRY(make_timestamp(
                CAST(substr(fecha, 1, 4) AS BIGINT), CAST(substr(fecha, 6, 2) AS BIGINT), CAST(substr(fecha, 9, 2) AS BIGINT),
                CAST(substr(fecha, 12, 2) AS BIGINT), CAST(substr(fecha, 15, 2) AS BIGINT),
                coalesce(TRY_CAST(regexp_extract(fecha, '^.{16}:([0-9]{2}(\.[0-9]{1,6})?)', 1) AS DOUBLE), 0)))
              - coalesce(
                  CASE WHEN regexp_matches(fecha, '[+-][0-9]{2}:[0-9]{2}$')
                       THEN (CASE WHEN substr(fecha, -6, 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(substr(fecha, -5, 2) AS INTEGER) * 60 + CAST(substr(fecha, -2, 2) AS INTEGER))
                            * INTERVAL 1 MINUTE END,
                  INTERVAL 0 MINUTE)
    END AS ts,
    CASE WHEN regexp_full_match(latitud, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(latitud) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitud, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(longitud) AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(aqi, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(aqi, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS aqi_value
  FROM mediciones_feed
),
r AS (
  SELECT id AS reading_id, timezone('UTC', fecha) AS ts, ciudad AS city, estado AS state,
         CASE WHEN isnan(latitud) THEN NULL ELSE latitud END AS lat,
         CASE WHEN isnan(longitud) THEN NULL ELSE longitud END AS lon,
         contaminante AS pollutant, aqi, categoria AS category
  FROM mediciones),
l AS (
  SELECT reading_id, ts, nullif(ciudad, '') AS city, nullif(estado, '') AS state, lat, lon,
         nullif(contaminante, '') AS pollutant, aqi_value AS aqi, nullif(categoria, '') AS category,
         row_number() OVER (PARTITION BY reading_id
                            ORDER BY recibido DESC, archivo DESC, fecha DESC NULLS LAST, p.aqi DESC NULLS LAST) AS rn
  FROM p WHERE reading_id IS NOT NULL),
winners AS (SELECT * EXCLUDE (rn) FROM l WHERE rn = 1)
SELECT * FROM winners
UNION ALL SELECT r.* FROM r WHERE r.reading_id IS NULL OR r.reading_id NOT IN (SELECT reading_id FROM winners)
