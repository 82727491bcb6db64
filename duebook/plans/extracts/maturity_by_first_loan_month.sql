WITH customers AS (
    SELECT date_trunc('month', min(booked_on))::DATE AS first_loan_month, max(dpd) AS dpd,
           DATE '2018-07-15' - min(next_due_on) AS days_due, sum(outstanding_cents) AS owed
    FROM (${loans_on_day})
    WHERE user_id IS NOT NULL AND booked_on <= DATE '2018-07-15'
    GROUP BY user_id
)
SELECT first_loan_month,
       count(*) FILTER (days_due >= 1) AS matured1_users, count(*) FILTER (dpd >= 1) AS dpd1_users,
       count(*) FILTER (days_due >= 8) AS matured7_users, count(*) FILTER (days_due >= 8 AND dpd >= 7) AS dpd7_users,
       count(*) FILTER (days_due >= 31) AS matured30_users,
       count(*) FILTER (days_due >= 31 AND dpd >= 30) AS dpd30_users,
       sum(owed) FILTER (days_due >= 1) / 100 AS matured1_outstanding
FROM customers
GROUP BY first_loan_month
