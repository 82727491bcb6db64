SELECT product_line, count(*) AS loans, round(sum(amount_cents) / 100) AS lent,
       round(sum(amount_cents) / count(*)) / 100 AS mean_loan
FROM (${distinct_loans})
GROUP BY product_line
