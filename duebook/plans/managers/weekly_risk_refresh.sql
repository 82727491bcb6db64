SELECT 'manager_risk' AS table_name, count(*) AS row_count, count(DISTINCT manager_id) AS managers,
       sum(principal) AS principal, sum(outstanding) AS outstanding, max(max_dpd) AS max_dpd
FROM (${manager_scorecard})
UNION ALL
SELECT 'overdue_accounts', count(*), count(DISTINCT manager_id), sum(principal), sum(outstanding), max(dpd)
FROM (${overdue_accounts})
