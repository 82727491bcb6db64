SELECT strftime(o.created_at, '%Y-%-m') AS month, sum(r.principal_cents) / 100 AS principal
FROM loan_orders o JOIN repayments r USING (order_id) JOIN user_orgs ON org_user_id = o.user_id
WHERE product_line = 202013 AND amount_cents > 0 AND state >= 350 AND o.user_id NOT BETWEEN 3000000 AND 5000000
  AND o.created_at >= TIMESTAMP '2017-12-09' AND r.created_at >= TIMESTAMP '2017-12-09'
GROUP BY ALL
ORDER BY month
