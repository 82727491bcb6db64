WITH loans AS (
    SELECT snapshot_date, coalesce(max(outstanding_cents), 0) AS owed,
           CASE WHEN owed <= 0 THEN -1 WHEN max(dpd) >= 180 THEN 180 WHEN max(dpd) >= 30 THEN 30
                WHEN max(dpd) >= 7 THEN 7 WHEN max(dpd) >= 1 THEN 1 ELSE 0 END AS tier
    FROM loan_snapshots
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY order_id, snapshot_date
)
SELECT snapshot_date, tier, count(*) AS loans, sum(owed)::BIGINT AS outstanding_cents FROM loans GROUP BY ALL
