WITH segments(segment, types) AS (
    VALUES ('student', [0, 1, 3]), ('vocational', [240]), ('worker', [220, 230]), ('cash_advance', [200])
), members AS (
    SELECT DISTINCT user_id, segment, unnest([1, 7, 30, 180]) AS tier
    FROM users JOIN segments ON list_contains(types, user_type)
), totals AS (
    SELECT user_id, max(dpd) AS dpd, sum(outstanding_cents) AS owed FROM repayments GROUP BY user_id
)
SELECT segment, tier, count(*) AS users, count(*) FILTER (owed > 0) AS active_users,
       coalesce(sum(owed), 0)::BIGINT AS outstanding_cents,
       count(*) FILTER (dpd >= tier) AS overdue_users,
       coalesce(sum(owed) FILTER (dpd >= tier), 0)::BIGINT AS overdue_cents,
       overdue_users / nullif(active_users, 0) AS user_rate,
       overdue_cents / nullif(outstanding_cents, 0) AS amount_rate
FROM members LEFT JOIN totals USING (user_id)
GROUP BY segment, tier
