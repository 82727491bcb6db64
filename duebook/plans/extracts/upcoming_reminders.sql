SELECT DISTINCT user_id, order_id, due_on, due_on - 3 AS remind_on, due_on + 30 AS defaults_on
FROM repayments
WHERE outstanding_cents > 0 AND due_on >= DATE '2018-08-01'
