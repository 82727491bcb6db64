WITH month_ends AS (
    SELECT * FROM loan_snapshots WHERE snapshot_date = last_day(snapshot_date)
), loans AS (
    SELECT date_trunc('month', min(booked_on))::DATE AS vintage, coalesce(max(principal_cents), 0) AS lent,
           min(snapshot_date) FILTER (dpd >= 30) AS bad_on
    FROM month_ends
    GROUP BY order_id
), aged AS (
    SELECT *, date_diff('month', vintage, bad_on) AS bad_after,
           unnest(generate_series(0, date_diff('month', vintage, (SELECT max(snapshot_date) FROM month_ends))))::INT
               AS months_on_book
    FROM loans
)
SELECT vintage, months_on_book, count(*) AS loans, sum(lent)::BIGINT AS principal_cents,
       count(*) FILTER (bad_after <= months_on_book) AS bad_loans,
       sum(if(bad_after <= months_on_book, lent, 0))::BIGINT AS bad_principal_cents,
       bad_principal_cents / nullif(principal_cents, 0) AS bad_rate
FROM aged
GROUP BY vintage, months_on_book
