SELECT DISTINCT application_id, decision_id, user_id, created_at, decided_at,
       (epoch_us(decided_at) - epoch_us(created_at)) // 1000000 AS delay_seconds
FROM credit_applications JOIN decision_log USING (user_id)
WHERE scene = 231050 AND decided_at BETWEEN created_at AND created_at + INTERVAL 10 MINUTE
