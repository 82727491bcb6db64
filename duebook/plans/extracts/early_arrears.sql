SELECT user_id, order_id, instalment_no, due_on, dpd, outstanding_cents FROM repayments WHERE dpd > 0 AND dpd < 30
