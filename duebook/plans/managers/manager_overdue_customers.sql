WITH totals AS (
    SELECT user_id, min(created_at) AS first_created_at, max(dpd) AS dpd,
           sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-09-01'
    GROUP BY user_id
)
SELECT manager_id, manager_name, manager_district, manager_center, employed, totals.*
FROM totals JOIN credit_grants USING (user_id) JOIN user_managers USING (user_id) LEFT JOIN managers USING (manager_id)
WHERE dpd >= 1 AND auth_at >= TIMESTAMP '2017-09-01' AND manager_id IN (22978, 22414, 22691)
