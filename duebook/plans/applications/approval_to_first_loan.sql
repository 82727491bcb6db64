WITH people AS (
    SELECT user_id, min(created_at) AS applied_at, min(created_at) FILTER (state >= 350) AS approved_at
    FROM credit_applications
    WHERE credit_type <> 30 AND created_at IS NOT NULL AND user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY user_id
), waits AS (
    SELECT *, (SELECT min(created_at)::DATE FROM loan_orders o
               WHERE o.user_id = people.user_id AND state >= 350 AND amount_cents > 0 AND created_at >= approved_at
              ) - approved_at::DATE AS days
    FROM people
)
SELECT date_trunc('month', applied_at)::DATE AS apply_month, count(*) AS applicants,
       count(approved_at) AS approved_users, count(days) AS borrowers,
       count(*) FILTER (days <= 7) AS borrowers_7d, count(*) FILTER (days <= 30) AS borrowers_30d,
       avg(days) AS mean_wait_days
FROM waits
GROUP BY apply_month
