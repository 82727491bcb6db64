SELECT user_id, base_auth_at::DATE AS granted_on, base_auth_date::DATE AS booked_on
FROM users
WHERE booked_on > granted_on
