WITH open_orders AS (
    SELECT max(dpd) AS dpd, (SELECT max(product_line) FROM loan_orders o WHERE o.order_id = r.order_id) AS product_line
    FROM repayments r
    GROUP BY order_id
    HAVING sum(outstanding_cents) > 0
)
SELECT product_line, count(*) AS active_orders, count(*) FILTER (dpd >= 1) AS overdue_orders,
       round(10000 * overdue_orders / active_orders) / 100 || '%' AS overdue_pct
FROM open_orders
GROUP BY product_line
