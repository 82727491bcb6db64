SELECT year(created_at)::INT AS year, month(created_at)::INT AS month,
       count(*) AS loans, sum(amount_cents)::BIGINT AS amount_cents
FROM (${distinct_loans})
GROUP BY ALL
