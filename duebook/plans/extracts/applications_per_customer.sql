SELECT applications, count(*) AS users
FROM (SELECT count(*) AS applications FROM credit_applications WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY applications
