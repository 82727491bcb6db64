WITH totals AS (
    SELECT user_id, order_id, max(dpd) AS dpd, coalesce(sum(outstanding_cents), 0)::BIGINT AS outstanding_cents
    FROM repayments
    GROUP BY ALL
)
SELECT order_id, product_line, user_id, manager_id, manager_name, dpd, outstanding_cents
FROM totals JOIN (SELECT DISTINCT * FROM user_managers) USING (user_id)
     LEFT JOIN (SELECT DISTINCT order_id, product_line FROM loan_orders) USING (order_id)
     LEFT JOIN (SELECT DISTINCT manager_id, manager_name FROM managers) USING (manager_id)
WHERE dpd >= 1 AND manager_id > 0
