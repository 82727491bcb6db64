SELECT date_trunc('month', due_on)::DATE AS due_month,
       sum(outstanding_cents) FILTER (dpd >= 1) / 100 AS dpd1_amount,
       sum(outstanding_cents) FILTER (dpd >= 7) / 100 AS dpd7_amount,
       sum(outstanding_cents) FILTER (dpd >= 30) / 100 AS dpd30_amount,
       sum(outstanding_cents) FILTER (dpd >= 180) / 100 AS dpd180_amount
FROM repayments
GROUP BY due_month
