WITH profile AS (
    SELECT user_id, list_sort(list(DISTINCT manager_id)) AS p FROM users WHERE manager_id > 0 GROUP BY user_id
), sales AS (
    SELECT user_id, list_sort(list(DISTINCT manager_id)) AS s FROM user_managers WHERE manager_id > 0 GROUP BY user_id
)
SELECT user_id,
       CASE WHEN len(p) > 1 OR len(s) > 1 THEN 'several' WHEN s IS NULL THEN 'profile_only'
            WHEN p IS NULL THEN 'sales_only' WHEN p <> s THEN 'different' END AS finding,
       coalesce(array_to_string(p, ','), '') AS profile_managers,
       coalesce(array_to_string(s, ','), '') AS sales_managers
FROM profile FULL JOIN sales USING (user_id)
WHERE finding IS NOT NULL
