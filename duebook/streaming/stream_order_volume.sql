WITH placed AS (
    SELECT DISTINCT order_id, user_id, created_at, amount_cents, district
    FROM loan_orders JOIN user_orgs ON org_user_id = user_id
    WHERE product_line = 202013 AND amount_cents > 0 AND state >= 350 AND created_at >= TIMESTAMP '2017-12-09'
      AND user_id NOT BETWEEN 3000000 AND 5000000
)
SELECT created_at::DATE AS order_date, district, count(*) AS orders, sum(amount_cents)::BIGINT AS amount_cents
FROM placed
GROUP BY ALL
