WITH feeds(table_name, times) AS (
              SELECT 'credit_applications', list(created_at) FROM credit_applications
    UNION ALL SELECT 'credit_grants', list(auth_at) FROM credit_grants
    UNION ALL SELECT 'loan_orders', list(created_at) FROM loan_orders
    UNION ALL SELECT 'repayments', list(created_at) FROM repayments
    UNION ALL SELECT 'decision_log', list(decided_at) FROM decision_log
)
SELECT table_name,
       list_max([moment FOR moment IN times IF moment <= TIMESTAMP '2018-08-01 10:00:00']) AS latest_at,
       coalesce(len([moment FOR moment IN times IF moment > TIMESTAMP '2018-08-01 10:00:00']), 0) AS future_rows,
       TIMESTAMP '2018-08-01 10:00:00' AS checked_at,
       (epoch_us(checked_at) - epoch_us(latest_at)) // 1000000 AS seconds_behind
FROM feeds
