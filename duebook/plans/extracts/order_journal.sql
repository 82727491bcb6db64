SELECT * FROM loan_orders ORDER BY created_at NULLS FIRST, order_id
