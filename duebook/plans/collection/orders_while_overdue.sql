WITH loans AS (
    SELECT DISTINCT order_id, user_id, created_at::DATE AS order_date
    FROM loan_orders
    WHERE state >= 350 AND amount_cents > 0
)
SELECT loans.*, count(*) AS late_instalments, (order_date - min(due_on))::INT AS dpd_at_order
FROM loans JOIN (SELECT DISTINCT * FROM repayments) USING (user_id)
WHERE order_date - due_on BETWEEN 1 AND greatest(dpd, settled_dpd, 0)
GROUP BY loans.order_id, loans.user_id, order_date
