SELECT log_date,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN decided_at IS NULL THEN 'no_time'
            WHEN scene IS NULL THEN 'no_scene' WHEN coalesce(payload, '') IN ('', '[]') THEN 'empty_payload'
            WHEN payload NOT LIKE '[{%}]' THEN 'broken_payload' ELSE 'accepted' END AS verdict,
       count(DISTINCT decision_id) AS decisions, count(*) - decisions AS copies_dropped,
       count(DISTINCT decision_id) FILTER (decided_at::DATE < log_date) AS late_decisions
FROM decision_log
GROUP BY log_date, verdict
