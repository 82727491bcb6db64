SELECT * FROM user_managers WHERE user_id = 32258119
