WITH features AS (
    SELECT ['id_num_fraud_apply_count_3mon', 'id_num_fraud_apply_count_12mon',
            'bureau_score', 'monthly_income', 'phone_months'] AS list
), outcomes AS (
    SELECT user_id, count(*) FILTER (dpd >= 30 OR settled_dpd >= 30) > 0 AS is_bad,
           unnest((SELECT list FROM features)) AS feature
    FROM repayments
    WHERE user_id IS NOT NULL AND due_on <= DATE '2018-07-02'
    GROUP BY user_id
), first_checks AS (
    SELECT user_id, payload
    FROM decision_log
    WHERE scene = 231050 AND decided_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY decided_at, decision_id) = 1
), measured AS (
    SELECT feature, is_bad,
           try_cast(regexp_extract(payload, '"' || feature || '","value":([0-9]{1,9})[,}]', 1) AS INT) AS n
    FROM outcomes JOIN first_checks USING (user_id)
    WHERE n IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
           count(*) FILTER (is_bad) OVER upward / nullif(count(*) FILTER (is_bad) OVER own, 0)
               - count(*) FILTER (NOT is_bad) OVER upward / nullif(count(*) FILTER (NOT is_bad) OVER own, 0) AS gap
    FROM measured
    WINDOW own AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY n)
)
SELECT feature, count(*) FILTER (NOT is_bad) AS goods, count(*) FILTER (is_bad) AS bads,
       (sum(mid_rank) FILTER (is_bad) - bads * (bads + 1) / 2) / nullif(goods * bads, 0) AS auc, max(abs(gap)) AS ks
FROM (SELECT unnest(list) AS feature FROM features) LEFT JOIN ranked USING (feature)
GROUP BY feature
