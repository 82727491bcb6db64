WITH stored(table_name, user_id, order_id) AS (
              SELECT 'loan_orders', user_id, order_id FROM loan_orders
    UNION ALL SELECT 'repayments', user_id, order_id FROM repayments
    UNION ALL SELECT 'loan_snapshots', user_id, order_id FROM loan_snapshots
    UNION ALL SELECT 'users', user_id, NULL FROM users
    UNION ALL SELECT 'credit_limits', user_id, NULL FROM credit_limits
    UNION ALL SELECT 'credit_grants', user_id, NULL FROM credit_grants
    UNION ALL SELECT 'user_managers', user_id, NULL FROM user_managers
    UNION ALL SELECT 'user_orgs', org_user_id, NULL FROM user_orgs
    UNION ALL SELECT 'credit_applications', user_id, NULL FROM credit_applications
    UNION ALL SELECT 'decision_log', user_id, NULL FROM decision_log
    UNION ALL SELECT 'bureau_outcomes', user_id, NULL FROM bureau_outcomes
), judged AS (
    SELECT *, CASE WHEN user_id BETWEEN 3000000 AND 5000000 THEN 'direct'
                   WHEN user_id IS NULL
                        AND order_id IN (SELECT order_id FROM stored WHERE user_id BETWEEN 3000000 AND 5000000)
                   THEN 'linked'
                   ELSE 'stays' END AS fate
    FROM stored
)
SELECT table_name, count(fate) AS rows_before,
       count(*) FILTER (fate = 'direct') AS erased_direct, count(*) FILTER (fate = 'linked') AS erased_linked,
       count(*) FILTER (fate = 'stays') AS rows_after, count(DISTINCT user_id) FILTER (fate = 'stays') AS users_after
FROM unnest([
    'loan_orders', 'repayments', 'loan_snapshots', 'users', 'credit_limits', 'credit_grants', 'user_managers',
    'user_orgs', 'credit_applications', 'decision_log', 'bureau_outcomes'
]) AS names(table_name) LEFT JOIN judged USING (table_name)
GROUP BY table_name
