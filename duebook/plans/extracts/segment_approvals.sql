SELECT DISTINCT user_id, application_id, product_code, segment
FROM (${segmented_customers}) JOIN credit_applications USING (user_id)
WHERE state >= 350
