SELECT user_id, credit_limit_cents / 100 AS credit_limit, used_credit_cents / 100 AS used_credit,
       (credit_limit_cents - used_credit_cents) / 100 AS available_credit
FROM users
