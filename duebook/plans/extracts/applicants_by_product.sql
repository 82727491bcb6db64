SELECT product_code, count(DISTINCT user_id) AS applicants FROM credit_applications GROUP BY product_code
