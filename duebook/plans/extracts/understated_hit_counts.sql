SELECT user_id, max(token) AS text_max, max(try_cast(regexp_extract(token, '^-?[0-9]+$') AS DOUBLE)) AS numeric_max
FROM (${decision_tokens})
WHERE user_id IS NOT NULL AND decision_id IN (SELECT decision_id FROM decision_log WHERE scene = 231050)
GROUP BY user_id
HAVING try_cast(regexp_extract(text_max, '^-?[0-9]+$') AS DOUBLE) IS DISTINCT FROM numeric_max
