WITH placed AS (
    SELECT DISTINCT user_id, depth, [business, district, center, parent_company, company, area][1:depth] AS path
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS depth FROM users)
), totals AS (
    SELECT user_id, max(dpd) AS dpd, sum(outstanding_cents) AS owed FROM repayments GROUP BY user_id
)
SELECT depth, path[1] AS business, path[2] AS district, path[3] AS center,
       path[4] AS parent_company, path[5] AS company, path[6] AS area,
       count(*) AS users, count(*) FILTER (owed > 0) AS active_users, count(*) FILTER (dpd >= 30) AS dpd30_users,
       coalesce(sum(owed), 0)::BIGINT AS outstanding_cents,
       coalesce(sum(owed) FILTER (dpd >= 30), 0)::BIGINT AS dpd30_cents
FROM placed LEFT JOIN totals USING (user_id)
GROUP BY depth, path
