WITH cohort AS (
    SELECT user_id, max(product_code) AS applied_product, min(created_at) AS applied_at
    FROM credit_applications
    WHERE product_code IN (4040, 4041, 4043, 4046, 4047) AND credit_type IN (10, 20, 130) AND state >= 350
      AND created_at BETWEEN TIMESTAMP '2017-11-20' AND TIMESTAMP '2018-07-15'
      AND user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY user_id
), exposure AS (
    SELECT user_id, true AS has_loans, max(dpd) AS dpd, DATE '2018-07-15' - min(next_due_on) AS days_due,
           sum(principal_cents) AS lent, sum(outstanding_cents) AS owed,
           sum(principal_cents) FILTER (order_type <> 250) AS standard,
           sum(principal_cents) FILTER (order_type = 250) AS special
    FROM loan_snapshots
    WHERE snapshot_date = DATE '2018-08-01' AND booked_on <= DATE '2018-07-15'
    GROUP BY user_id
)
SELECT '' AS row_index, TIMESTAMP '2018-08-01 10:00:00' AS modified_at, 1 AS version,
       if(applied_product = 4043 AND applied_at::DATE - base_auth_at::DATE <= 14, 4041, applied_product)
           AS product_code,
       count(DISTINCT user_id) AS approved_users,
       count(DISTINCT user_id) FILTER (has_loans) AS transacting_users,
       count(DISTINCT user_id) FILTER (owed > 0) AS active_users,
       count(DISTINCT user_id) FILTER (days_due >= 1) AS matured1_users,
       count(DISTINCT user_id) FILTER (dpd >= 1) AS dpd1_users,
       count(DISTINCT user_id) FILTER (days_due >= 8) AS matured7_users,
       count(DISTINCT user_id) FILTER (days_due >= 8 AND dpd >= 7) AS dpd7_users,
       count(DISTINCT user_id) FILTER (days_due >= 31) AS matured30_users,
       count(DISTINCT user_id) FILTER (days_due >= 31 AND dpd >= 30) AS dpd30_users,
       round(sum(lent) / 100) AS principal,
       round(sum(standard) / 100) AS principal_standard,
       round(sum(special) / 100) AS principal_special,
       round(sum(owed) / 100) AS outstanding,
       round(sum(lent) FILTER (days_due >= 1) / 100) AS matured1_principal,
       round(sum(owed) FILTER (days_due >= 1) / 100) AS matured1_outstanding,
       round(sum(owed) FILTER (dpd >= 1) / 100) AS dpd1_amount,
       round(sum(owed) FILTER (dpd >= 7) / 100) AS dpd7_amount,
       round(sum(owed) FILTER (dpd >= 30) / 100) AS dpd30_amount
FROM cohort JOIN credit_limits USING (user_id) LEFT JOIN exposure USING (user_id)
GROUP BY product_code
