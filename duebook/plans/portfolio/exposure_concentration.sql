WITH debtors AS (
    SELECT user_id, sum(outstanding_cents) AS owed
    FROM loan_snapshots
    WHERE snapshot_date = DATE '2018-08-01' AND user_id IS NOT NULL
    GROUP BY user_id
    HAVING owed > 0
), ranked AS (
    SELECT owed, ceil(100 * row_number() OVER (ORDER BY owed DESC, user_id) / count(*) OVER ())::INT AS top_percent
    FROM debtors
)
SELECT top_percent, count(*) AS users, sum(owed)::BIGINT AS outstanding_cents, min(owed)::BIGINT AS smallest_cents,
       sum(sum(owed)) OVER (ORDER BY top_percent) / sum(sum(owed)) OVER () AS cumulative_share
FROM ranked
GROUP BY top_percent
