SELECT order_type, sum(outstanding_cents) / 100 AS outstanding,
       sum(outstanding_cents) FILTER (worst >= 1) / 100 AS dpd1_amount,
       sum(outstanding_cents) FILTER (worst >= 7) / 100 AS dpd7_amount,
       sum(outstanding_cents) FILTER (worst >= 30) / 100 AS dpd30_amount,
       sum(outstanding_cents) FILTER (worst >= 180) / 100 AS dpd180_amount
FROM (SELECT *, max(dpd) OVER (PARTITION BY user_id, order_type) AS worst FROM (${loans_on_day}))
WHERE user_id IS NOT NULL
GROUP BY order_type
