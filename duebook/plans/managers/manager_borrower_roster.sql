WITH segments(segment, types) AS (
    VALUES ('student', [0, 1, 3]), ('vocational', [240]), ('worker', [220, 230]), ('cash_advance', [200])
), borrowers AS (
    SELECT user_id AS borrower_id
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-07-01'
    GROUP BY user_id
    HAVING sum(outstanding_cents) > 0
)
SELECT DISTINCT business, district, center, segment, manager_id, manager_name, employed,
       manager_department, manager_district, manager_center, base_auth_date::DATE AS cohort_date, borrower_id
FROM users JOIN segments ON list_contains(types, user_type) JOIN credit_applications USING (user_id)
     LEFT JOIN managers USING (manager_id) LEFT JOIN borrowers ON borrower_id = user_id
WHERE base_auth_at >= TIMESTAMP '2017-07-01' AND created_at >= TIMESTAMP '2017-07-01'
  AND business_type = 40 AND credit_type IN (10, 20) AND state >= 350
