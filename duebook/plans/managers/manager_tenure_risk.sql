WITH totals AS (
    SELECT user_id, max(dpd) AS dpd, sum(outstanding_cents) AS owed FROM repayments GROUP BY user_id
), bands AS (
    SELECT employed,
           CASE WHEN auth_on - hired_on >= 365 THEN '365+' WHEN auth_on - hired_on >= 90 THEN '90-364'
                WHEN auth_on >= hired_on THEN '0-89' WHEN auth_on < hired_on THEN 'inherited'
                ELSE 'unknown' END AS tenure_band,
           count(DISTINCT manager_id) AS managers, unnest(list(DISTINCT user_id)) AS user_id
    FROM users JOIN managers USING (manager_id)
    WHERE auth_on IS NOT NULL
    GROUP BY employed, tenure_band
)
SELECT employed, tenure_band, managers, count(*) AS users, count(*) FILTER (dpd >= 30) AS dpd30_users,
       coalesce(sum(owed), 0)::BIGINT AS outstanding_cents,
       coalesce(sum(owed) FILTER (dpd >= 30), 0)::BIGINT AS dpd30_cents, dpd30_users / count(*) AS dpd30_rate
FROM bands LEFT JOIN totals USING (user_id)
GROUP BY employed, tenure_band, managers
