SELECT user_id, max(dpd) AS dpd, min(next_due_on) AS next_due_on,
       sum(principal_cents) / 100 AS principal,
       sum(principal_cents) FILTER (order_type <> 250) / 100 AS principal_standard,
       sum(principal_cents) FILTER (order_type = 250) / 100 AS principal_special,
       sum(outstanding_cents) / 100 AS outstanding,
       CASE WHEN DATE '2018-07-15' - min(next_due_on) >= 31 THEN 30
            WHEN DATE '2018-07-15' - min(next_due_on) >= 8 THEN 7
            WHEN DATE '2018-07-15' - min(next_due_on) >= 1 THEN 1
            ELSE 0 END AS matured_tier
FROM loan_snapshots
WHERE snapshot_date = DATE '2018-08-01' AND booked_on <= DATE '2018-07-15'
GROUP BY user_id
