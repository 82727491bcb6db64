SELECT *
FROM loan_orders
WHERE state >= 350 AND (coalesce(amount_cents, 0) <= 0 OR user_id IS NULL OR created_at IS NULL)
