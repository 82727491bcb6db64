WITH overdue AS (
    SELECT user_id, order_id, due_on + unnest(generate_series(1, greatest(dpd, settled_dpd, 0)))::INT AS day
    FROM repayments
    WHERE user_id IS NOT NULL
), runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
    FROM overdue
    WHERE day <= DATE '2018-08-01'
)
SELECT user_id, (row_number() OVER spells)::INT AS spell_no, min(day) AS spell_start, max(day) AS spell_end,
       count(DISTINCT day)::INT AS spell_days, count(DISTINCT order_id) AS orders,
       (min(day) - lag(max(day)) OVER spells - 1)::INT AS free_days
FROM runs
GROUP BY user_id, run
WINDOW spells AS (PARTITION BY user_id ORDER BY run)
