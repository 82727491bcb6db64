WITH due AS (
    SELECT DISTINCT *, settled_dpd >= 1 AS recovered, settled_dpd IS NULL AND dpd >= 1 AS unpaid
    FROM repayments
    WHERE due_on < DATE '2018-08-01'
)
SELECT date_trunc('month', due_on)::DATE AS due_month, count(*) AS instalments,
       count(*) FILTER (recovered OR unpaid) AS late_instalments, count(*) FILTER (unpaid) AS open_instalments,
       count(*) FILTER (recovered AND settled_dpd <= 1) AS recovered_1d,
       count(*) FILTER (recovered AND settled_dpd <= 7) AS recovered_7d,
       count(*) FILTER (recovered AND settled_dpd <= 30) AS recovered_30d,
       count(*) FILTER (recovered) / nullif(late_instalments, 0) AS recovery_rate,
       median(settled_dpd) FILTER (recovered) AS median_days
FROM due
GROUP BY due_month
