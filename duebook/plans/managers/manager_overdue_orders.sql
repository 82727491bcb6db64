WITH totals AS (
    SELECT user_id, order_id, min(created_at) AS first_created_at, max(dpd) AS dpd,
           sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
    FROM repayments
    WHERE created_at >= TIMESTAMP '2018-03-01'
    GROUP BY user_id, order_id
)
SELECT manager_id, manager_name, manager_district, manager_center, employed, hired_on, totals.*
FROM totals JOIN credit_grants USING (user_id) JOIN user_managers USING (user_id) LEFT JOIN managers USING (manager_id)
WHERE dpd >= 1 AND auth_at >= TIMESTAMP '2018-03-01' AND manager_id = 22647
