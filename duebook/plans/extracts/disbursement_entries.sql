SELECT DISTINCT order_id, created_at::DATE AS posted_on, 'loans_receivable' AS account, 'debit' AS side, amount_cents
FROM loan_orders
WHERE state >= 350 AND amount_cents > 0
