WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM credit_applications
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no FROM marked
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS applications,
       count(*) FILTER (state >= 350) AS approvals
FROM numbered
GROUP BY user_id, session_no
HAVING applications >= 3
