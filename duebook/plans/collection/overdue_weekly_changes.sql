WITH days AS (
    SELECT snapshot_date, user_id, coalesce(max(dpd), 0) AS dpd, coalesce(sum(outstanding_cents), 0)::BIGINT AS owed
    FROM loan_snapshots
    WHERE user_id IS NOT NULL
    GROUP BY snapshot_date, user_id
)
SELECT user_id,
       CASE WHEN b.dpd IS NULL THEN 'vanished' WHEN b.dpd < 1 THEN 'cured' WHEN a.dpd IS NULL OR a.dpd < 1 THEN 'new'
            WHEN b.owed < a.owed THEN 'paying' ELSE 'stuck' END AS movement,
       a.dpd AS dpd_before, a.owed AS cents_before, b.dpd AS dpd_now, b.owed AS cents_now
FROM (FROM days WHERE snapshot_date = DATE '2018-07-25') a
     FULL JOIN (FROM days WHERE snapshot_date = DATE '2018-08-01') b USING (user_id)
WHERE a.dpd >= 1 OR b.dpd >= 1
