WITH segments(segment, types) AS (
    VALUES ('student', [0, 1, 3]), ('vocational', [240]), ('worker', [220, 230]), ('cash_advance', [200])
)
SELECT user_id, user_type, segment FROM users JOIN segments ON list_contains(types, user_type)
