SELECT hour(created_at)::INT AS hour, count(*) AS loans, sum(amount_cents)::BIGINT AS amount_cents
FROM (${distinct_loans})
GROUP BY ALL
