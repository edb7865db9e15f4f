-- Per landing file and numeric or time field: rows, missing values and unreadable values.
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
f AS (
  SELECT archivo, 'id' AS field, id AS raw, reading_id IS NULL AS bad FROM p
  UNION ALL SELECT archivo, 'fecha', fecha, ts IS NULL FROM p
  UNION ALL SELECT archivo, 'latitud', latitud, lat IS NULL FROM p
  UNION ALL SELECT archivo, 'longitud', longitud, lon IS NULL FROM p
  UNION ALL SELECT archivo, 'aqi', aqi, aqi_value IS NULL FROM p)
SELECT archivo AS source_file, field, count(*) AS n_rows,
       count(*) FILTER (WHERE raw IS NULL OR regexp_full_match(raw, '\s*')) AS n_missing,
       count(*) FILTER (WHERE bad AND NOT (raw IS NULL OR regexp_full_match(raw, '\s*'))) AS n_invalid
FROM f GROUP BY 1, 2
