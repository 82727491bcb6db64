SELECT user_id, order_id, count(*) AS instalment_rows, max(dpd) AS dpd, max(settled_dpd) AS settled_dpd,
       min(due_on) AS first_due_on, min(created_at) AS first_created_at,
       sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
FROM repayments
WHERE created_at >= TIMESTAMP '2017-12-09'
GROUP BY user_id, order_id
