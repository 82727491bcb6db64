WITH labelled AS (
    SELECT date_trunc('month', log_date)::DATE AS log_month, payload,
           unnest(['id_num_fraud_apply_count_3mon', 'id_num_fraud_apply_count_12mon', 'bureau_score']) AS feature,
           unnest([[1, 4, 7, 10], [1, 4, 7, 10], [550, 600, 650, 700]]) AS cuts
    FROM (SELECT DISTINCT * FROM decision_log WHERE scene = 231050)
), binned AS (
    SELECT feature, log_month,
           try_cast(regexp_extract(payload, '"' || feature || '","value":([0-9]{1,9})[,}]', 1) AS INT) AS n,
           coalesce((n >= cuts[1])::INT + (n >= cuts[2])::INT + (n >= cuts[3])::INT + (n >= cuts[4])::INT, 5)
               AS own_bin,
           unnest(range(6)) AS bin
    FROM labelled
), shares AS (
    SELECT feature, log_month, bin, count(*) AS decisions, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 3) AS p
    FROM binned
    GROUP BY feature, log_month, bin
), compared AS (
    SELECT *, coalesce(max(p) FILTER (log_month = DATE '2017-11-01') OVER (PARTITION BY feature, bin), 0.5 / 3) AS q
    FROM shares
)
SELECT feature, log_month, decisions, sum((p - q) * ln(p / q)) AS psi FROM compared GROUP BY ALL
