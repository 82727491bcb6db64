SELECT * FROM users WHERE user_id NOT BETWEEN 3000000 AND 5000000
