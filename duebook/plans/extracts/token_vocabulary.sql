SELECT token, count(*) AS log_rows, try_cast(regexp_extract(token, '^-?[0-9]+$') AS DOUBLE) AS read_as
FROM (${decision_tokens})
GROUP BY token
