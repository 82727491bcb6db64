SELECT * FROM loan_orders
