WITH tokens AS (
    SELECT *, regexp_extract(payload, '"id_num_fraud_apply_count_3mon","value":(-[0-9]+|[A-Z|a-z|0-9]+)', 1) AS token
    FROM decision_log
    WHERE scene = 231050 AND date_trunc('month', log_date) = DATE '2017-11-01'
)
SELECT user_id, max(token) AS hits_3m FROM tokens GROUP BY user_id
