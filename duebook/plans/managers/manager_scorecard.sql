WITH segments(segment, types) AS (
    VALUES ('student', [0, 1, 3]), ('vocational', [240]), ('worker', [220, 230]), ('cash_advance', [200])
), totals AS (
    SELECT user_id, max(dpd) AS dpd, sum(principal_cents) AS lent, sum(outstanding_cents) AS owed
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-07-01'
    GROUP BY user_id
)
SELECT business, district, center, parent_company, company, area, segment, manager_id, manager_name, employed,
       manager_department, manager_district, manager_center, base_auth_date::DATE AS cohort_date,
       sum(used_credit_cents) / 100 AS used_credit, sum(credit_limit_cents) / 100 AS credit_limit,
       count(DISTINCT user_id) FILTER (owed > 0) AS active_users,
       count(DISTINCT user_id) FILTER (dpd >= 1) AS dpd1_users,
       count(DISTINCT user_id) FILTER (dpd >= 7) AS dpd7_users,
       count(DISTINCT user_id) FILTER (dpd >= 30) AS dpd30_users,
       max(dpd) AS max_dpd, sum(lent) / 100 AS principal, sum(owed) / 100 AS outstanding,
       sum(owed) FILTER (dpd >= 1) / 100 AS dpd1_amount,
       sum(owed) FILTER (dpd >= 7) / 100 AS dpd7_amount,
       sum(owed) FILTER (dpd >= 30) / 100 AS dpd30_amount,
       count(DISTINCT user_id) AS approved_users,
       count(DISTINCT user_id) FILTER (dpd >= 180) AS dpd180_users,
       sum(owed) FILTER (dpd >= 180) / 100 AS dpd180_amount
FROM users JOIN segments ON list_contains(types, user_type) JOIN credit_applications USING (user_id)
     LEFT JOIN managers USING (manager_id) LEFT JOIN totals USING (user_id)
WHERE base_auth_at >= TIMESTAMP '2017-07-01' AND created_at >= TIMESTAMP '2017-07-01'
  AND business_type = 40 AND credit_type IN (10, 20) AND state >= 350
GROUP BY ALL
