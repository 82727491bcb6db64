WITH loans AS (
    SELECT DISTINCT order_id, user_id, created_at, amount_cents
    FROM loan_orders
    WHERE state >= 350 AND amount_cents > 0 AND created_at IS NOT NULL AND user_id NOT BETWEEN 3000000 AND 5000000
), members AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM loans GROUP BY user_id
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_users FROM members GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_since, cohort_users,
       count(DISTINCT user_id) AS borrowing_users, count(*) AS orders, sum(amount_cents)::BIGINT AS amount_cents,
       borrowing_users / cohort_users AS retention
FROM loans JOIN members USING (user_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
