SELECT channel, count(user_id) FILTER (state >= 350) AS approved, count(user_id) FILTER (state < 350) AS not_approved
FROM credit_applications
GROUP BY channel
