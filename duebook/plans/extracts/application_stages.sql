SELECT product_code,
       CASE WHEN state < 350 THEN 'not_approved' WHEN state = 350 THEN 'approved' WHEN state > 350 THEN 'past_approval'
       END AS stage,
       count(*) AS applications
FROM credit_applications
GROUP BY ALL
