WITH cohort AS (
    SELECT user_id, max(product_code) AS applied_product, min(created_at) AS applied_at
    FROM credit_applications
    WHERE product_code IN (4040, 4041, 4043, 4046, 4047) AND credit_type IN (10, 20, 130) AND state >= 350
      AND created_at BETWEEN TIMESTAMP '2017-11-20' AND TIMESTAMP '2018-07-15'
      AND user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY user_id
)
SELECT user_id, applied_product, applied_at, base_auth_at, (applied_at::DATE - base_auth_at::DATE)::INT AS gap_days,
       if(applied_product = 4043 AND gap_days <= 14, 4041, applied_product) AS product_code
FROM cohort JOIN credit_limits USING (user_id)
