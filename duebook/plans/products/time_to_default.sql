WITH loans AS (
    SELECT min(instalment_no) FILTER (dpd >= 30 OR settled_dpd >= 30) AS default_no, max(instalment_no) AS last_no,
           (SELECT max(product_line) FROM loan_orders o WHERE o.order_id = r.order_id) AS product_line
    FROM repayments r
    WHERE instalment_no >= 1 AND due_on <= DATE '2018-07-02'
    GROUP BY order_id
), endings AS (
    SELECT product_line, coalesce(default_no, last_no) AS instalment_no,
           (sum(count(*)) OVER (PARTITION BY product_line ORDER BY instalment_no DESC))::BIGINT AS at_risk,
           count(default_no) AS defaults, count(*) - count(default_no) AS censored
    FROM loans
    GROUP BY product_line, instalment_no
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY product_line ORDER BY instalment_no) AS survival
FROM endings
