WITH book AS (
    SELECT order_id, max(amount_cents) AS order_cents FROM loan_orders WHERE state >= 350 GROUP BY order_id
), plan AS (
    SELECT order_id, sum(principal_cents)::BIGINT AS plan_principal_cents,
           sum(outstanding_cents)::BIGINT AS plan_outstanding_cents
    FROM repayments
    GROUP BY order_id
), today AS (
    SELECT order_id, sum(outstanding_cents)::BIGINT AS snapshot_outstanding_cents
    FROM loan_snapshots
    WHERE snapshot_date = DATE '2018-08-01'
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN book.order_id IS NULL THEN 'no_order' WHEN plan.order_id IS NULL THEN 'no_plan'
            WHEN today.order_id IS NULL THEN 'no_snapshot'
            WHEN order_cents IS DISTINCT FROM plan_principal_cents THEN 'principal_differs'
            WHEN plan_outstanding_cents IS DISTINCT FROM snapshot_outstanding_cents THEN 'outstanding_differs'
       END AS finding,
       order_cents, plan_principal_cents, plan_outstanding_cents, snapshot_outstanding_cents
FROM book FULL JOIN plan USING (order_id) FULL JOIN today USING (order_id)
WHERE finding IS NOT NULL
