WITH totals AS (
    SELECT user_id, max(dpd) AS dpd, sum(outstanding_cents) AS owed FROM repayments GROUP BY user_id
), books AS (
    SELECT manager_id,
           (SELECT max(manager_district) FROM managers m WHERE m.manager_id = b.manager_id) AS manager_district,
           count(*) AS active_users, sum(owed)::BIGINT AS outstanding_cents,
           sum(if(dpd >= 30, owed, 0))::BIGINT AS dpd30_cents, dpd30_cents / outstanding_cents AS dpd30_rate
    FROM (SELECT DISTINCT * FROM user_managers) b JOIN totals USING (user_id)
    WHERE manager_id > 0 AND owed > 0
    GROUP BY manager_id
)
SELECT *, sum(dpd30_cents) OVER district / sum(outstanding_cents) OVER district AS district_rate,
       (row_number() OVER (district ORDER BY dpd30_rate DESC, outstanding_cents DESC, manager_id))::INT AS district_rank
FROM books
WINDOW district AS (PARTITION BY manager_district)
