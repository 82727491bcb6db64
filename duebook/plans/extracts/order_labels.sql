SELECT order_id, product_line || '/' || year(created_at) || '/' || order_id AS order_label FROM loan_orders
