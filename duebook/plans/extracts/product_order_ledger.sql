WITH totals AS (
    SELECT order_id, max(dpd) AS dpd,
           sum(principal_cents) / 100 AS principal, sum(outstanding_cents) / 100 AS outstanding
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-12-09'
    GROUP BY user_id, order_id
)
SELECT order_id, user_id, created_at::DATE AS order_date, business, district, center, dpd, principal, outstanding
FROM loan_orders JOIN totals USING (order_id) JOIN user_orgs ON org_user_id = user_id
WHERE product_line = 202013 AND amount_cents > 0 AND state >= 350 AND created_at >= TIMESTAMP '2017-12-09'
  AND user_id NOT BETWEEN 3000000 AND 5000000
