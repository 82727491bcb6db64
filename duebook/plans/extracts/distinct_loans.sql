SELECT order_id, amount_cents, min(created_at) AS created_at, max(product_line) AS product_line
FROM loan_orders
WHERE state >= 350 AND amount_cents > 0
GROUP BY order_id, amount_cents, loan_orders.created_at::DATE
