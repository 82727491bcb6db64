WITH totals AS (
    SELECT user_id, min(created_at) AS first_created_at, max(dpd) AS dpd, max(settled_dpd) AS settled_dpd,
           sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
    FROM repayments
    WHERE created_at >= TIMESTAMP '2018-04-01'
    GROUP BY user_id
)
SELECT manager_id, manager_name, manager_district, manager_center, employed, totals.*
FROM totals JOIN users USING (user_id) LEFT JOIN managers USING (manager_id)
WHERE base_auth_at >= TIMESTAMP '2017-10-01' AND manager_id = 22357
