WITH loans AS (
    SELECT order_id, snapshot_date, coalesce(max(outstanding_cents), 0) AS owed,
           CASE WHEN owed <= 0 THEN -1 WHEN max(dpd) >= 180 THEN 180 WHEN max(dpd) >= 30 THEN 30
                WHEN max(dpd) >= 7 THEN 7 WHEN max(dpd) >= 1 THEN 1 ELSE 0 END AS tier
    FROM loan_snapshots
    GROUP BY order_id, snapshot_date
), moves AS (
    SELECT a.snapshot_date AS from_date, a.tier AS from_tier, coalesce(b.tier, -2) AS to_tier,
           count(*) AS loans, sum(a.owed)::BIGINT AS outstanding_cents
    FROM loans a LEFT JOIN loans b ON b.order_id = a.order_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
    WHERE a.snapshot_date = last_day(a.snapshot_date) AND a.tier <> -1
      AND last_day(a.snapshot_date + 1) IN (SELECT snapshot_date FROM loan_snapshots)
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER origin AS loan_share,
       outstanding_cents / sum(outstanding_cents) OVER origin AS amount_share
FROM moves
WINDOW origin AS (PARTITION BY from_date, from_tier)
