SELECT user_id, base_auth_at, min(created_at) AS first_created_at,
       sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
FROM (SELECT user_id, min(base_auth_at) AS base_auth_at FROM credit_limits GROUP BY user_id)
     LEFT JOIN repayments USING (user_id)
GROUP BY ALL
