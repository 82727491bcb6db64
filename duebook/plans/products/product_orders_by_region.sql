WITH totals AS (
    SELECT order_id, max(dpd) AS dpd, sum(principal_cents) AS lent, sum(outstanding_cents) AS owed
    FROM repayments
    WHERE created_at BETWEEN TIMESTAMP '2018-07-01' AND TIMESTAMP '2018-07-31'
    GROUP BY user_id, order_id
)
SELECT created_at::DATE AS order_date, business, district, center, user_id, order_id, dpd,
       lent / 100 AS principal, owed / 100 AS outstanding
FROM loan_orders JOIN totals USING (order_id) JOIN user_orgs ON org_user_id = user_id
WHERE product_line = 202013 AND amount_cents > 0 AND state >= 350 AND user_id NOT BETWEEN 3000000 AND 5000000
  AND created_at BETWEEN TIMESTAMP '2018-07-01' AND TIMESTAMP '2018-07-31'
ORDER BY order_date
