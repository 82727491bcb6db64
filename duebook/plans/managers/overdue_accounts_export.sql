WITH totals AS (
    SELECT user_id, min(created_at) AS first_created_at, max(dpd) AS dpd,
           sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-06-01' AND user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY user_id
), products AS (
    SELECT user_id, max(product_code) AS product_code
    FROM credit_applications
    WHERE product_code IN (4010, 4040, 4041, 4043, 4046, 4047) AND credit_type IN (10, 20, 130)
      AND channel = 300 AND state >= 350 AND created_at >= TIMESTAMP '2017-06-01'
    GROUP BY user_id
)
SELECT '' AS row_index, TIMESTAMP '2018-08-01 10:00:00' AS modified_at, 1 AS version,
       manager_id, manager_name, manager_department, manager_district, manager_center, employed, hired_on,
       user_id, product_code, first_created_at, dpd, principal, outstanding
FROM totals JOIN products USING (user_id) JOIN users USING (user_id) LEFT JOIN managers USING (manager_id)
WHERE dpd >= 1 AND user_type IN (220, 230) AND manager_id > 0 AND base_auth_at >= TIMESTAMP '2017-06-01'
