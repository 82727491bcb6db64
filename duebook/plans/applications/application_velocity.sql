SELECT a.application_id, a.user_id, a.created_at,
       count(*) FILTER (p.created_at >= a.created_at - INTERVAL 1 DAY) AS prior_1d,
       count(*) FILTER (p.created_at >= a.created_at - INTERVAL 7 DAY) AS prior_7d,
       count(*) FILTER (p.created_at >= a.created_at - INTERVAL 90 DAY) AS prior_90d,
       count(*) FILTER (p.created_at >= a.created_at - INTERVAL 90 DAY AND p.state < 350) AS unapproved_90d,
       max(p.created_at) AS previous_at
FROM credit_applications a LEFT JOIN credit_applications p ON p.user_id = a.user_id AND p.created_at < a.created_at
WHERE a.user_id IS NOT NULL AND a.created_at IS NOT NULL
GROUP BY a.application_id, a.user_id, a.created_at
