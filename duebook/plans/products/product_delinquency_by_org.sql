WITH totals AS (
    SELECT order_id, max(dpd) AS dpd, sum(principal_cents) AS lent, sum(outstanding_cents) AS owed
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-12-09'
    GROUP BY user_id, order_id
)
SELECT created_at::DATE AS order_date, business, district, center,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (owed > 0) AS active_orders,
       count(DISTINCT order_id) FILTER (dpd >= 1) AS dpd1_orders,
       count(DISTINCT order_id) FILTER (dpd >= 7) AS dpd7_orders,
       count(DISTINCT order_id) FILTER (dpd >= 30) AS dpd30_orders,
       sum(lent) / 100 AS principal, sum(owed) / 100 AS outstanding,
       sum(owed) FILTER (dpd >= 1) / 100 AS dpd1_amount,
       sum(owed) FILTER (dpd >= 7) / 100 AS dpd7_amount,
       sum(owed) FILTER (dpd >= 30) / 100 AS dpd30_amount
FROM loan_orders JOIN totals USING (order_id) JOIN user_orgs ON org_user_id = user_id
WHERE product_line = 202013 AND amount_cents > 0 AND state >= 350 AND created_at >= TIMESTAMP '2017-12-09'
  AND user_id NOT BETWEEN 3000000 AND 5000000
GROUP BY ALL
