WITH debtors AS (
    SELECT user_id, max(dpd) AS worst, sum(outstanding_cents)::BIGINT AS owed,
           coalesce(sum(outstanding_cents) FILTER (dpd >= 1), 0)::BIGINT AS overdue_cents
    FROM repayments
    WHERE user_id NOT BETWEEN 3000000 AND 5000000
    GROUP BY user_id
    HAVING worst >= 1 AND owed > 0
), owned AS (
    SELECT *, (SELECT coalesce(max(manager_id), 0) FROM user_managers b JOIN managers USING (manager_id)
               WHERE b.user_id = debtors.user_id AND manager_id > 0 AND employed = 1) AS owner_id
    FROM debtors
)
SELECT user_id, owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY worst DESC, owed DESC, user_id) AS priority,
       worst AS dpd, owed AS outstanding_cents, overdue_cents
FROM owned
