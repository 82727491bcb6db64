WITH customers AS (
    SELECT user_id, coalesce(max(used_credit_cents), 0) AS used, coalesce(max(credit_limit_cents), 0) AS granted,
           user_id IN (SELECT user_id FROM repayments WHERE dpd >= 30) AS in_default
    FROM users
    GROUP BY user_id
)
SELECT CASE WHEN granted <= 0 THEN 'no_limit' WHEN used <= 0 THEN 'unused' WHEN used <= 0.3 * granted THEN 'low'
            WHEN used <= 0.7 * granted THEN 'medium' WHEN used <= granted THEN 'high' ELSE 'over_limit' END AS band,
       count(*) AS users, sum(used)::BIGINT AS used_cents, sum(granted)::BIGINT AS limit_cents,
       count(*) FILTER (in_default) AS dpd30_users, dpd30_users / count(*) AS dpd30_rate
FROM customers
GROUP BY band
