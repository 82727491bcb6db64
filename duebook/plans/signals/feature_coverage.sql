WITH labelled AS (
    SELECT log_date, payload, unnest(['id_num_fraud_apply_count_3mon', 'id_num_fraud_apply_count_12mon',
                                      'bureau_score', 'monthly_income', 'phone_months']) AS feature
    FROM (SELECT DISTINCT * FROM decision_log WHERE scene = 231050)
), states AS (
    SELECT log_date, feature, '"' || feature || '","value":' AS tag,
           substr(payload, nullif(strpos(payload, tag), 0) + length(tag)) AS rest,
           CASE WHEN rest IS NULL THEN 'absent' WHEN regexp_matches(rest, '^[0-9]{1,9}[,}]') THEN 'usable'
                WHEN regexp_matches(rest, '^-[0-9]') THEN 'negative' ELSE 'unreadable' END AS state
    FROM labelled
)
SELECT log_date, feature, count(*) AS decisions,
       count(*) FILTER (state = 'usable') AS usable, count(*) FILTER (state = 'negative') AS negative,
       count(*) FILTER (state = 'unreadable') AS unreadable, count(*) FILTER (state = 'absent') AS absent,
       usable < decisions / 2 AS outage
FROM states
GROUP BY log_date, feature
