WITH r AS (
    SELECT row_number() OVER () AS rid, request_id, body, TRY_CAST(body AS JSON) AS j
    FROM score_requests
), o AS (
    SELECT rid, request_id, body, j, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM r
), spec(field, pos, is_float, required) AS (
    VALUES ('transaction_count', 1, false, false), ('total_plan_days', 2, false, false),
           ('total_amount_paid', 3, true, false), ('total_songs_completed', 4, false, false),
           ('total_songs_985_completed', 5, false, false), ('total_unique_songs', 6, false, false),
           ('total_secs_played', 7, true, false), ('listening_day_count', 8, false, false),
           ('age_cleaned', 9, false, false), ('is_male', 10, false, true), ('is_female', 11, false, true)
), cells AS (
    SELECT o.rid, s.field, s.pos, s.is_float, s.required, o.is_obj,
           CASE WHEN o.is_obj THEN json_type(o.j, '$."' || s.field || '"') END AS kind,
           CASE WHEN o.is_obj THEN json_extract_string(o.j, '$."' || s.field || '"') END AS txt
    FROM o CROSS JOIN spec s
), typed AS (
    SELECT *,
           kind IS NULL OR kind = 'NULL' AS missing,
           CASE WHEN is_float AND kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(txt AS DOUBLE) END AS fnum,
           CASE WHEN NOT is_float AND kind = 'BOOLEAN' THEN CASE WHEN txt = 'true' THEN 1 ELSE 0 END
                WHEN NOT is_float AND kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                     AND TRY_CAST(txt AS DECIMAL(38, 18)) = floor(TRY_CAST(txt AS DECIMAL(38, 18)))
                     AND TRY_CAST(txt AS DECIMAL(38, 18)) BETWEEN -9223372036854775808 AND 9223372036854775807
                THEN CAST(TRY_CAST(txt AS DECIMAL(38, 18)) AS BIGINT) END AS inum
    FROM cells
), judged AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN NULL
                WHEN missing AND required THEN field || ': missing'
                WHEN NOT missing AND ((is_float AND fnum IS NULL) OR (NOT is_float AND inum IS NULL))
                THEN field || CASE WHEN is_float THEN ': not a number' ELSE ': not an integer' END
           END AS msg
    FROM typed
), per_row AS (
    SELECT rid,
           max(inum) FILTER (WHERE field = 'transaction_count') AS transaction_count,
           max(inum) FILTER (WHERE field = 'total_plan_days') AS total_plan_days,
           max(fnum) FILTER (WHERE field = 'total_amount_paid') AS total_amount_paid,
           max(inum) FILTER (WHERE field = 'total_songs_completed') AS total_songs_completed,
           max(inum) FILTER (WHERE field = 'total_songs_985_completed') AS total_songs_985_completed,
           max(inum) FILTER (WHERE field = 'total_unique_songs') AS total_unique_songs,
           max(fnum) FILTER (WHERE field = 'total_secs_played') AS total_secs_played,
           max(inum) FILTER (WHERE field = 'listening_day_count') AS listening_day_count,
           max(inum) FILTER (WHERE field = 'age_cleaned') AS age_cleaned,
           max(inum) FILTER (WHERE field = 'is_male') AS is_male,
           max(inum) FILTER (WHERE field = 'is_female') AS is_female,
           bool_or(missing) AS any_missing,
           list(msg ORDER BY pos) FILTER (WHERE msg IS NOT NULL) AS field_errors
    FROM judged GROUP BY rid
)
SELECT o.request_id,
       p.transaction_count, p.total_plan_days, p.total_amount_paid, p.total_songs_completed,
       p.total_songs_985_completed, p.total_unique_songs, p.total_secs_played,
       p.listening_day_count, p.age_cleaned, p.is_male, p.is_female,
       CASE WHEN NOT o.is_obj OR len(coalesce(p.field_errors, [])) > 0 THEN 'invalid'
            WHEN p.any_missing THEN 'incomplete' ELSE 'ok' END AS status,
       CASE WHEN NOT o.is_obj THEN ['body: not a JSON object']
            ELSE coalesce(p.field_errors, CAST([] AS VARCHAR[])) END AS errors
FROM o JOIN per_row p ON o.rid = p.rid
