SELECT product_line, 100 * avg((state >= 350)::INT) AS approved_percent FROM loan_orders GROUP BY product_line
