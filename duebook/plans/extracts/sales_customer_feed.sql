SELECT manager_id AS account_manager_id, user_id AS customer_id, auth_on AS granted_on FROM users
