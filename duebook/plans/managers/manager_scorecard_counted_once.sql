WITH customers AS (
    SELECT manager_id, user_id, count(*) AS pairings
    FROM users JOIN credit_applications USING (user_id)
    WHERE base_auth_at >= TIMESTAMP '2017-07-01' AND user_type IN (0, 1, 3, 200, 220, 230, 240)
      AND created_at >= TIMESTAMP '2017-07-01' AND business_type = 40 AND credit_type IN (10, 20) AND state >= 350
    GROUP BY ALL
), totals AS (
    SELECT user_id, max(dpd) AS dpd, sum(principal_cents) AS lent, sum(outstanding_cents) AS owed
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-07-01'
    GROUP BY user_id
)
SELECT manager_id, count(*) AS approved_users, count(*) FILTER (owed > 0) AS active_users,
       count(*) FILTER (dpd >= 30) AS dpd30_users,
       coalesce(sum(lent), 0)::BIGINT AS principal_cents, coalesce(sum(owed), 0)::BIGINT AS outstanding_cents,
       coalesce(sum(owed) FILTER (dpd >= 30), 0)::BIGINT AS dpd30_cents,
       coalesce(sum(owed * pairings), 0)::BIGINT AS inflated_outstanding_cents
FROM customers LEFT JOIN totals USING (user_id)
GROUP BY manager_id
