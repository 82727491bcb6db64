WITH days AS (
    SELECT order_id, snapshot_date, coalesce(max(dpd), 0) AS worst,
           CASE WHEN coalesce(max(outstanding_cents), 0) <= 0 THEN -1 WHEN worst >= 180 THEN 180
                WHEN worst >= 30 THEN 30 WHEN worst >= 7 THEN 7 WHEN worst >= 1 THEN 1 ELSE 0 END AS tier
    FROM loan_snapshots
    GROUP BY order_id, snapshot_date
), ended AS (
    SELECT *, (SELECT min(snapshot_date) FROM days later
               WHERE later.order_id = days.order_id AND later.snapshot_date > days.snapshot_date
                 AND later.tier <> days.tier
              ) AS valid_to
    FROM days
)
SELECT order_id, min(snapshot_date) AS valid_from, valid_to, tier, count(*) AS snapshot_days, max(worst) AS max_dpd
FROM ended
GROUP BY order_id, valid_to, tier
