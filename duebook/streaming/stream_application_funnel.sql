SELECT created_at::DATE AS apply_date, product_code, channel, count(*) AS applications,
       count(*) FILTER (state = 350) AS approvals, count(*) FILTER (state >= 350) AS credited,
       count(DISTINCT user_id) AS applicants
FROM credit_applications
WHERE credit_type <> 30 AND created_at IS NOT NULL
GROUP BY ALL
