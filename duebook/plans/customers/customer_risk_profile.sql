WITH segments(segment, types) AS (
    VALUES ('student', [0, 1, 3]), ('vocational', [240]), ('worker', [220, 230]), ('cash_advance', [200])
), customers AS (
    SELECT user_id AS id, max(user_type) AS user_type
    FROM users
    WHERE user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY id
), today AS (
    SELECT * FROM loan_snapshots WHERE snapshot_date = DATE '2018-08-01'
)
SELECT id AS user_id,
       (SELECT segment FROM segments WHERE list_contains(types, user_type)) AS segment,
       (SELECT count(*) FROM credit_applications WHERE user_id = id) AS applications,
       (SELECT count(*) FROM credit_applications WHERE user_id = id AND state >= 350) AS approvals,
       (SELECT count(DISTINCT order_id) FROM repayments WHERE user_id = id) AS orders,
       (SELECT greatest(max(dpd), max(settled_dpd)) FROM repayments WHERE user_id = id) AS worst_dpd,
       (SELECT max(dpd) FROM today WHERE user_id = id) AS current_dpd,
       (SELECT sum(outstanding_cents) FROM today WHERE user_id = id)::BIGINT AS outstanding_cents,
       (SELECT max(try_cast(
            regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":([0-9]{1,9})[,}]', 1) AS INT
        ))
        FROM decision_log WHERE user_id = id AND scene = 231050) AS peak_hits_12m
FROM customers
