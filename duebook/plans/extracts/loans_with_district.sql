SELECT user_id, order_id, product_line, amount_cents, district
FROM loan_orders JOIN (SELECT DISTINCT org_user_id, district FROM user_orgs) ON org_user_id = user_id
WHERE state >= 350 AND amount_cents > 0
