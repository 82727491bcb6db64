SELECT applied_product, product_code, count(DISTINCT user_id) AS users FROM (${approved_cohort}) GROUP BY ALL
