SELECT user_id, snapshot_date, count(*) AS loan_rows, max(dpd) AS dpd,
       sum(outstanding_cents)::BIGINT AS outstanding_cents, max(max(dpd)) OVER (PARTITION BY user_id) AS worst_dpd
FROM loan_snapshots
WHERE user_id IS NOT NULL
GROUP BY user_id, snapshot_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)
