SELECT snapshot_date, count(*) AS row_count, count(DISTINCT order_id) AS loans, count(DISTINCT user_id) AS users,
       sum(principal_cents)::BIGINT AS principal_cents, sum(outstanding_cents)::BIGINT AS outstanding_cents
FROM loan_snapshots
GROUP BY snapshot_date
