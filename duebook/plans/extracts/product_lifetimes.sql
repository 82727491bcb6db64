SELECT product_code, channel, min(created_at) AS first_applied_at, max(created_at) AS last_applied_at,
       max(state) AS furthest_state
FROM credit_applications
GROUP BY ALL
