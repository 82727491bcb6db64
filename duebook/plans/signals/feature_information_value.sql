WITH outcomes AS (
    SELECT user_id, count(*) FILTER (dpd >= 30 OR settled_dpd >= 30) > 0 AS is_bad,
           unnest(['id_num_fraud_apply_count_3mon', 'id_num_fraud_apply_count_12mon',
                   'bureau_score', 'monthly_income', 'phone_months']) AS feature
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
    FROM outcomes LEFT JOIN first_checks USING (user_id)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY n NULLS LAST) - 1 AS smaller,
           count(n) OVER (PARTITION BY feature) AS known
    FROM measured
), bins AS (
    SELECT feature, if(n IS NULL, 0, 1 + 5 * smaller // nullif(known, 0))::INT AS bin,
           count(*) FILTER (NOT is_bad) AS goods, count(*) FILTER (is_bad) AS bads
    FROM ranked
    GROUP BY ALL
), shares AS (
    SELECT *, (goods + 0.5) / (sum(goods) OVER own + 0.5 * count(*) OVER own) AS g,
           (bads + 0.5) / (sum(bads) OVER own + 0.5 * count(*) OVER own) AS b
    FROM bins
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, bin, goods, bads, ln(g / b) AS woe,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
