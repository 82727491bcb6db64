WITH signals AS (
    SELECT user_id, decision_id, decided_at,
           try_cast(regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":([0-9]{1,9})[,}]', 1) AS INT)
               AS hits_12m
    FROM decision_log
    WHERE scene = 231050 AND hits_12m IS NOT NULL
)
SELECT order_id, o.user_id, created_at, decision_id, decided_at, hits_12m
FROM loan_orders o LEFT JOIN signals s ON s.user_id = o.user_id AND decided_at <= created_at
QUALIFY row_number() OVER (PARTITION BY order_id, o.user_id, created_at ORDER BY decided_at DESC, decision_id DESC) = 1
