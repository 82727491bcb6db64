WITH overdue AS (
    SELECT DISTINCT user_id, due_on + unnest(generate_series(1, greatest(dpd, settled_dpd, 0)))::INT AS day
    FROM repayments
    WHERE user_id IS NOT NULL AND due_on IS NOT NULL
), day_after AS (
    SELECT user_id, day + 1 AS day FROM overdue
), calendar AS (
    SELECT unnest(generate_series(DATE '2017-06-01', DATE '2018-08-01', INTERVAL 1 DAY))::DATE AS calendar_date
)
SELECT calendar_date,
       (SELECT count(*) FROM overdue WHERE day = calendar_date) AS overdue_users,
       (SELECT count(*) FROM (FROM overdue EXCEPT FROM day_after) WHERE day = calendar_date) AS entered_users,
       (SELECT count(*) FROM (FROM day_after EXCEPT FROM overdue) WHERE day = calendar_date) AS left_users
FROM calendar
