WITH attempts AS (
    SELECT user_id, created_at, max(state) AS state
    FROM credit_applications
    WHERE created_at::DATE BETWEEN DATE '2018-07-25' AND DATE '2018-07-31'
      AND product_code = 4010 AND channel = 300 AND credit_type <> 30
    GROUP BY ALL
)
SELECT created_at::DATE AS apply_date,
       count(DISTINCT (user_id, created_at)) FILTER (state IS NOT NULL) AS applications,
       count(DISTINCT (user_id, created_at)) FILTER (state = 350) AS approvals,
       round(sum(principal_cents) / 100) AS principal,
       round(sum(outstanding_cents) / 100) AS outstanding
FROM attempts JOIN loan_snapshots USING (user_id)
WHERE snapshot_date = DATE '2018-08-01'
GROUP BY apply_date
ORDER BY apply_date
