WITH links(child_table, parent_table, via) AS (
    VALUES ('credit_applications', 'users', 'user'), ('credit_applications', 'credit_limits', 'user'),
           ('loan_snapshots', 'credit_applications', 'user'), ('credit_grants', 'user_managers', 'user'),
           ('loan_orders', 'user_orgs', 'user'), ('repayments', 'loan_orders', 'order'),
           ('users', 'managers', 'manager'), ('user_managers', 'managers', 'manager')
), ids(name, via, id) AS (
              SELECT 'credit_applications', 'user', user_id FROM credit_applications
    UNION ALL SELECT 'users', 'user', user_id FROM users
    UNION ALL SELECT 'credit_limits', 'user', user_id FROM credit_limits
    UNION ALL SELECT 'loan_snapshots', 'user', user_id FROM loan_snapshots
    UNION ALL SELECT 'credit_grants', 'user', user_id FROM credit_grants
    UNION ALL SELECT 'user_managers', 'user', user_id FROM user_managers
    UNION ALL SELECT 'loan_orders', 'user', user_id FROM loan_orders
    UNION ALL SELECT 'user_orgs', 'user', org_user_id FROM user_orgs
    UNION ALL SELECT 'repayments', 'order', order_id FROM repayments
    UNION ALL SELECT 'loan_orders', 'order', order_id FROM loan_orders
    UNION ALL SELECT 'users', 'manager', manager_id FROM users
    UNION ALL SELECT 'user_managers', 'manager', manager_id FROM user_managers
    UNION ALL SELECT 'managers', 'manager', manager_id FROM managers
), counted AS (
    SELECT *, count(*) AS parents FROM ids GROUP BY ALL
)
SELECT child_table, parent_table, count(child.name) AS child_rows,
       count(child.name) FILTER (child.id IS NULL) AS null_key_rows,
       count(child.id) FILTER (parents IS NULL) AS orphan_rows,
       count(*) FILTER (parents > 1) AS multiplied_rows,
       coalesce(sum(parents), 0)::BIGINT AS joined_rows
FROM links LEFT JOIN ids child ON child.name = child_table AND child.via = links.via
     LEFT JOIN counted ON counted.name = parent_table AND counted.via = links.via AND counted.id = child.id
GROUP BY child_table, parent_table
