WITH people AS (
    SELECT user_id, created_at::DATE AS apply_date, bool_or(state >= 350) AS approved
    FROM credit_applications
    WHERE product_code = 4010 AND channel = 300 AND credit_type <> 30 AND user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), today AS (
    SELECT * FROM loan_snapshots WHERE snapshot_date = DATE '2018-08-01'
)
SELECT apply_date, count(DISTINCT user_id) AS applicants,
       count(DISTINCT user_id) FILTER (approved) AS approved_users,
       count(DISTINCT today.user_id) AS borrowers,
       approved_users / applicants AS approval_rate,
       sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
FROM people LEFT JOIN today USING (user_id)
GROUP BY apply_date
