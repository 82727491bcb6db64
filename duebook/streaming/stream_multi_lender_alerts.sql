WITH alerts AS (
    SELECT DISTINCT decision_id, user_id, decided_at,
           try_cast(regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":([0-9]{1,9})[,}]', 1) AS INT) AS n
    FROM decision_log
    WHERE scene = 231050 AND user_id IS NOT NULL AND decided_at IS NOT NULL AND n >= 10
)
SELECT user_id, count(*) AS alerts, min(decided_at) AS first_alert_at, max(decided_at) AS last_alert_at,
       max(n) AS peak_hits, last(n ORDER BY decided_at, decision_id) AS latest_hits
FROM alerts
GROUP BY user_id
