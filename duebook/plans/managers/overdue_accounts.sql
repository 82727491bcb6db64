WITH totals AS (
    SELECT user_id, min(created_at) AS first_created_at, max(dpd) AS dpd,
           sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-06-01' AND user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY user_id
)
SELECT manager_id, manager_name, manager_district, manager_center, employed, hired_on, totals.*
FROM totals JOIN users USING (user_id) LEFT JOIN managers USING (manager_id)
WHERE dpd >= 1 AND user_type IN (220, 230) AND manager_id > 0 AND base_auth_at >= TIMESTAMP '2017-06-01'
  AND user_id IN (SELECT user_id FROM credit_applications
                  WHERE product_code IN (4010, 4040, 4041, 4046) AND credit_type IN (10, 20, 130)
                    AND channel = 300 AND state >= 350 AND created_at >= TIMESTAMP '2017-06-01')
