SELECT (auth_on - base_auth_at::DATE)::INT AS days, count(*) AS customer_rows FROM users GROUP BY ALL
