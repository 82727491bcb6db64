WITH cutoffs AS (
    SELECT DISTINCT snapshot_date AS cutoff_date FROM loan_snapshots
), cohort AS (
    SELECT cutoff_date, user_id, max(product_code) AS applied_product, min(created_at) AS applied_at
    FROM credit_applications JOIN cutoffs ON created_at <= cutoff_date::TIMESTAMP
    WHERE product_code IN (4040, 4041, 4043, 4046, 4047) AND credit_type IN (10, 20, 130) AND state >= 350
      AND created_at >= TIMESTAMP '2017-11-20' AND user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY ALL
), exposure AS (
    SELECT snapshot_date AS cutoff_date, user_id, max(dpd) AS dpd,
           sum(principal_cents) AS lent, sum(outstanding_cents) AS owed
    FROM loan_snapshots
    WHERE booked_on <= snapshot_date
    GROUP BY ALL
)
SELECT cutoff_date,
       if(applied_product = 4043 AND applied_at::DATE - base_auth_at::DATE <= 14, 4041, applied_product)
           AS product_code,
       count(DISTINCT user_id) AS approved_users,
       count(DISTINCT user_id) FILTER (owed > 0) AS active_users,
       count(DISTINCT user_id) FILTER (dpd >= 1) AS dpd1_users,
       round(sum(lent) / 100) AS principal,
       round(sum(owed) / 100) AS outstanding,
       round(sum(owed) FILTER (dpd >= 1) / 100) AS dpd1_amount,
       round(sum(owed) FILTER (dpd >= 7) / 100) AS dpd7_amount,
       round(sum(owed) FILTER (dpd >= 30) / 100) AS dpd30_amount
FROM cohort JOIN credit_limits USING (user_id) LEFT JOIN exposure USING (cutoff_date, user_id)
GROUP BY cutoff_date, product_code
