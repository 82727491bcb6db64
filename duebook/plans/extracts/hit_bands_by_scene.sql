WITH peaks AS (
    SELECT scene, max(try_cast(
               regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":([0-9]{1,9})[,}]', 1) AS INT
           )) AS n
    FROM decision_log
    WHERE user_id IS NOT NULL
    GROUP BY scene, user_id
)
SELECT scene, count(*) FILTER (n = 0) AS users_0, count(*) FILTER (n IN (1, 2, 3)) AS users_1_3,
       count(*) FILTER (n IN (4, 5, 6)) AS users_4_6, count(*) FILTER (n IN (7, 8, 9)) AS users_7_9,
       count(*) FILTER (n >= 10) AS users_10_plus
FROM peaks
GROUP BY scene
