WITH lives AS (
    SELECT min(booked_on) AS booked_on, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           list(snapshot_date) AS days,
           unnest((SELECT list(DISTINCT snapshot_date) FROM loan_snapshots)) AS day
    FROM loan_snapshots
    GROUP BY order_id
)
SELECT day AS snapshot_date, count(*) FILTER (list_contains(days, day)) AS loans,
       count(*) FILTER (booked_on <= day AND day < first_day) AS late_loans,
       count(*) FILTER (day BETWEEN first_day AND last_day AND NOT list_contains(days, day)) AS skipped_loans,
       count(*) FILTER (day > last_day) AS dropped_loans
FROM lives
GROUP BY day
