SELECT user_id, manager_id, manager_name, manager_center, employed
FROM user_managers LEFT JOIN managers USING (manager_id)
