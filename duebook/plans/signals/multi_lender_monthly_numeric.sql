WITH counts AS (
    SELECT *, regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":([0-9]{1,9})[,}]', 1) AS digits
    FROM decision_log
    WHERE scene = 231050 AND user_id IS NOT NULL
), customers AS (
    SELECT strftime(log_date, '%Y-%m') AS month, user_id, max(digits::INT) AS n
    FROM counts
    WHERE digits <> ''
    GROUP BY ALL
)
SELECT month, count(*) AS users, sum(n)::BIGINT AS hits, avg(n) AS avg_hits,
       count(*) FILTER (n = 0) AS users_0,
       count(*) FILTER (n IN (1, 2, 3)) AS users_1_3,
       count(*) FILTER (n IN (4, 5, 6)) AS users_4_6,
       count(*) FILTER (n IN (7, 8, 9)) AS users_7_9,
       count(*) FILTER (n >= 10) AS users_10_plus
FROM customers
GROUP BY month
ORDER BY month
