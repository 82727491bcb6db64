WITH loans AS (
    SELECT order_id, snapshot_date AS month_end, coalesce(max(outstanding_cents), 0) AS balance,
           coalesce(max(principal_cents), balance) AS lent,
           snapshot_date = min(snapshot_date) OVER (PARTITION BY order_id) AS is_new,
           dense_rank() OVER (ORDER BY snapshot_date) AS month
    FROM loan_snapshots
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY order_id, snapshot_date
), earlier AS (
    SELECT order_id, month + 1 AS month, balance AS opening FROM loans
)
SELECT max(month_end) AS month_end,
       coalesce(sum(opening), 0)::BIGINT AS opening_cents,
       count(*) FILTER (is_new) AS new_loans,
       coalesce(sum(lent) FILTER (is_new), 0)::BIGINT AS lent_cents,
       coalesce(sum(if(is_new, lent, opening) - balance), 0)::BIGINT AS repaid_cents,
       coalesce(sum(opening) FILTER (balance IS NULL), 0)::BIGINT AS dropped_cents,
       coalesce(sum(balance) FILTER (NOT is_new AND opening IS NULL), 0)::BIGINT AS returned_cents,
       sum(balance)::BIGINT AS closing_cents
FROM loans FULL JOIN earlier USING (order_id, month)
GROUP BY month
HAVING count(balance) > 0
