SELECT snapshot_date, count(DISTINCT user_id) FILTER (outstanding_cents > 0) AS active_users,
       count(DISTINCT user_id) FILTER (dpd >= 1) AS dpd1_users,
       count(DISTINCT user_id) FILTER (dpd >= 7) AS dpd7_users,
       count(DISTINCT user_id) FILTER (dpd >= 30) AS dpd30_users
FROM loan_snapshots
WHERE user_id IS NOT NULL
GROUP BY snapshot_date
