WITH loans AS (
    SELECT min(due_on) AS due_on, coalesce(greatest(max(dpd), max(settled_dpd)), 0) AS days_late,
           (SELECT max(product_line) FROM loan_orders o WHERE o.order_id = r.order_id) AS product_line
    FROM repayments r
    WHERE instalment_no = 1 AND due_on IS NOT NULL
    GROUP BY order_id
)
SELECT date_trunc('month', due_on)::DATE AS due_month, product_line, tier, count(*) AS matured_orders,
       count(*) FILTER (days_late >= tier) AS late_orders, late_orders / matured_orders AS late_rate
FROM loans JOIN (VALUES (1), (7), (30)) tiers(tier) ON due_on + tier <= DATE '2018-08-01'
GROUP BY due_month, product_line, tier
