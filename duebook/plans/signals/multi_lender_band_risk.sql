WITH outcomes AS (
    SELECT user_id, count(*) FILTER (dpd >= 30 OR settled_dpd >= 30) > 0 AS is_bad
    FROM repayments
    WHERE user_id IS NOT NULL AND due_on <= DATE '2018-07-02'
    GROUP BY user_id
), first_checks AS (
    SELECT user_id,
           try_cast(regexp_extract(payload, '"id_num_fraud_apply_count_12mon","value":([0-9]{1,9})[,}]', 1) AS INT) AS n
    FROM decision_log
    WHERE scene = 231050 AND decided_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY decided_at, decision_id) = 1
), bands AS (
    SELECT CASE WHEN n >= 10 THEN 10 WHEN n >= 7 THEN 7 WHEN n >= 4 THEN 4 WHEN n >= 1 THEN 1 WHEN n = 0 THEN 0
                ELSE -1 END AS band,
           count(*) AS borrowers, count(*) FILTER (is_bad) AS bad_borrowers
    FROM outcomes LEFT JOIN first_checks USING (user_id)
    GROUP BY band
)
SELECT *, bad_borrowers / borrowers AS bad_rate,
       sum(borrowers) OVER (ORDER BY band DESC) / sum(borrowers) OVER () AS refused_share,
       sum(bad_borrowers) OVER (ORDER BY band DESC) / nullif(sum(bad_borrowers) OVER (), 0) AS caught_share
FROM bands
