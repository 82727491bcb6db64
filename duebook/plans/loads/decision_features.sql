WITH parsed AS (
    SELECT DISTINCT *,
           regexp_extract_all(payload, '"name":"([A-Za-z0-9_]+)","value":(-[0-9]+|[A-Z|a-z|0-9]+)') AS entries
    FROM decision_log
), entries AS (
    SELECT decision_id, user_id, log_date, scene, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM parsed
)
SELECT decision_id, split_part(entry, '"', 4) AS feature, user_id, log_date, scene,
       split_part(arg_min(entry, place), ':', 3) AS token,
       try_cast(regexp_extract(token, '^-?[0-9]{1,9}$') AS INT) AS int_value
FROM entries
GROUP BY decision_id, feature, user_id, log_date, scene
