WITH customers AS (
    SELECT snapshot_date, user_id, max(dpd) AS dpd, coalesce(sum(outstanding_cents), 0) AS owed
    FROM loan_snapshots
    WHERE user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY ALL
), days AS (
    SELECT snapshot_date, count(*) AS users, count(*) FILTER (owed > 0) AS active_users,
           count(*) FILTER (dpd >= 1) AS dpd1_users,
           count(*) FILTER (dpd >= 7) AS dpd7_users,
           count(*) FILTER (dpd >= 30) AS dpd30_users,
           sum(owed)::BIGINT AS outstanding_cents,
           sum(if(dpd >= 1, owed, 0))::BIGINT AS dpd1_cents,
           sum(if(dpd >= 7, owed, 0))::BIGINT AS dpd7_cents,
           sum(if(dpd >= 30, owed, 0))::BIGINT AS dpd30_cents
    FROM customers
    GROUP BY snapshot_date
)
SELECT *, dpd30_cents / nullif(outstanding_cents, 0) AS dpd30_rate,
       outstanding_cents - lag(outstanding_cents) OVER (ORDER BY snapshot_date) AS change_cents
FROM days
