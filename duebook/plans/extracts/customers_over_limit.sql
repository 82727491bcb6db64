SELECT user_id, manager_id, used_credit_cents, credit_limit_cents
FROM users
WHERE used_credit_cents > credit_limit_cents
