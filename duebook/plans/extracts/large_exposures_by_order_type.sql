SELECT order_type, count(*) AS users, sum(owed)::BIGINT AS owed_cents
FROM (SELECT user_id, order_type, sum(outstanding_cents) AS owed FROM (${loans_on_day}) GROUP BY ALL)
WHERE user_id IS NOT NULL AND owed >= 1000000
GROUP BY order_type
