WITH tokens AS (
    SELECT *, regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":(-[0-9]+|[A-Z|a-z|0-9]+)', 1) AS token
    FROM decision_log
    WHERE scene = 231050 AND log_date BETWEEN DATE '2018-04-01' AND DATE '2018-08-01'
), customers AS (
    SELECT strftime(log_date, '%Y-%-m') AS month, user_id,
           try_cast(regexp_extract(max(token), '^-?[0-9]+$') AS DOUBLE) AS n
    FROM tokens
    GROUP BY month, user_id
)
SELECT month, count(user_id) FILTER (n >= 0) AS users, sum(n) AS hits,
       round(1000 * hits / nullif(users, 0)) / 1000 AS avg_hits,
       count(user_id) FILTER (n = 0) AS users_0,
       count(user_id) FILTER (n IN (1, 2, 3)) AS users_1_3,
       count(user_id) FILTER (n IN (4, 5, 6)) AS users_4_6,
       count(user_id) FILTER (n IN (7, 8, 9)) AS users_7_9,
       count(user_id) FILTER (n >= 10) AS users_10_plus
FROM customers
GROUP BY month
ORDER BY month
