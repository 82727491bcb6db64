SELECT order_type, count(DISTINCT user_id) FILTER (owed > 0) AS active_users,
       count(DISTINCT user_id) FILTER (dpd >= 1) AS dpd1_users,
       count(DISTINCT user_id) FILTER (dpd >= 7) AS dpd7_users,
       count(DISTINCT user_id) FILTER (dpd >= 30) AS dpd30_users,
       count(DISTINCT user_id) FILTER (dpd >= 180) AS dpd180_users
FROM (SELECT *, sum(outstanding_cents) OVER (PARTITION BY user_id, order_type) AS owed FROM (${loans_on_day}))
WHERE user_id IS NOT NULL
GROUP BY order_type
