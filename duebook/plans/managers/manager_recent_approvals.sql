SELECT user_id, manager_id, auth_on
FROM user_managers JOIN (SELECT DISTINCT user_id, auth_on FROM users) USING (user_id)
WHERE manager_id = 25242 AND auth_on BETWEEN DATE '2018-07-25' AND DATE '2018-08-01'
