WITH records(table_name, key, content) AS (
              SELECT 'users', [user_id], to_json(t) FROM users t
    UNION ALL SELECT 'managers', [manager_id], to_json(t) FROM managers t
    UNION ALL SELECT 'credit_limits', [user_id], to_json(t) FROM credit_limits t
    UNION ALL SELECT 'credit_grants', [user_id], to_json(t) FROM credit_grants t
    UNION ALL SELECT 'user_managers', [user_id], to_json(t) FROM user_managers t
    UNION ALL SELECT 'user_orgs', [org_user_id], to_json(t) FROM user_orgs t
    UNION ALL SELECT 'credit_applications', [application_id], to_json(t) FROM credit_applications t
    UNION ALL SELECT 'loan_orders', [order_id], to_json(t) FROM loan_orders t
    UNION ALL SELECT 'repayments', [order_id, instalment_no], to_json(t) FROM repayments t
    UNION ALL SELECT 'loan_snapshots', [order_id, epoch_ms(snapshot_date)], to_json(t) FROM loan_snapshots t
    UNION ALL SELECT 'decision_log', [decision_id], to_json(t) FROM decision_log t
), keyed AS (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS n, count(DISTINCT content) AS variants
    FROM records
    GROUP BY table_name, key
), audited AS (
    SELECT unnest(['users', 'managers', 'credit_limits', 'credit_grants', 'user_managers', 'user_orgs',
                   'credit_applications', 'loan_orders', 'repayments', 'loan_snapshots', 'decision_log']) AS table_name
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND n > 1) AS repeated_keys,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (complete), 0) AS max_rows_per_key
FROM audited LEFT JOIN keyed USING (table_name)
GROUP BY table_name
