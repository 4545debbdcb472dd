WITH r AS (
    SELECT request_id, any_value(body) AS body FROM score_requests GROUP BY request_id
), o AS (
    SELECT request_id, body, TRY_CAST(body AS JSON) AS j,
           coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS is_obj
    FROM r
), spec(field, is_float) AS (
    VALUES ('transaction_count', false), ('total_plan_days', false), ('total_amount_paid', true),
           ('total_songs_completed', false), ('total_songs_985_completed', false),
           ('total_unique_songs', false), ('total_secs_played', true), ('listening_day_count', false),
           ('age_cleaned', false), ('is_male', false), ('is_female', false)
), cells AS (
    SELECT s.field, s.is_float,
           json_type(o.j, '$."' || s.field || '"') AS kind,
           json_extract_string(o.j, '$."' || s.field || '"') AS txt
    FROM o CROSS JOIN spec s WHERE o.is_obj
), judged AS (
    SELECT field, kind IS NULL OR kind = 'NULL' AS missing,
           NOT (kind IS NULL OR kind = 'NULL') AND CASE
               WHEN is_float THEN NOT (kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                                       AND TRY_CAST(txt AS DOUBLE) IS NOT NULL)
               WHEN kind = 'BOOLEAN' THEN false
               ELSE NOT coalesce(kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                    AND TRY_CAST(txt AS DECIMAL(38, 18)) = floor(TRY_CAST(txt AS DECIMAL(38, 18)))
                    AND TRY_CAST(txt AS DECIMAL(38, 18)) BETWEEN -9223372036854775808 AND 9223372036854775807,
                    false)
           END AS rejected
    FROM cells
)
SELECT s.field, count(*) FILTER (WHERE j.missing) AS missing, count(*) FILTER (WHERE j.rejected) AS rejected
FROM spec s LEFT JOIN judged j ON s.field = j.field
GROUP BY s.field
UNION ALL
SELECT 'body', count(*) FILTER (WHERE body = ''), count(*) FILTER (WHERE body <> '' AND NOT is_obj)
FROM o
