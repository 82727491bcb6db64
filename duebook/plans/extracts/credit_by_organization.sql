SELECT business, district, center, parent_company, company, area,
       sum(credit_limit_cents)::BIGINT AS credit_limit_cents, sum(used_credit_cents)::BIGINT AS used_credit_cents
FROM users
GROUP BY ALL
