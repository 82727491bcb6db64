SELECT user_id, order_id, instalment_no, due_on, settled_dpd, principal_cents
FROM repayments
WHERE settled_dpd IS NOT NULL
