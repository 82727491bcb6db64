SELECT decision_id, user_id, log_date,
       regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":(-[0-9]+|[A-Z|a-z|0-9]+)', 1) AS token
FROM decision_log
