WITH totals AS (
    SELECT order_id, max(dpd) AS dpd, sum(principal_cents) AS lent, sum(outstanding_cents) AS owed
    FROM repayments
    WHERE created_at >= TIMESTAMP '2017-12-09'
    GROUP BY user_id, order_id
), facts AS (
    SELECT (order_id, created_at::DATE, business, district, center) AS placed, dpd, lent, owed
    FROM loan_orders JOIN totals USING (order_id) JOIN user_orgs ON org_user_id = user_id
    WHERE product_line = 202013 AND amount_cents > 0 AND state >= 350 AND created_at >= TIMESTAMP '2017-12-09'
      AND user_id NOT BETWEEN 3000000 AND 5000000
), tiers AS (
    SELECT tier, count(DISTINCT placed) AS total, count(DISTINCT placed) FILTER (owed > 0) AS active,
           count(DISTINCT placed) FILTER (dpd >= tier) AS late,
           sum(lent) AS all_lent, sum(owed) AS all_owed, sum(owed) FILTER (dpd >= tier) AS late_owed,
           round(late_owed / 100) AS late_amount,
           round(10000 * late / nullif(active, 0))::BIGINT / 100 || '%' AS order_pct,
           round(10000 * late_owed / nullif(all_owed, 0))::BIGINT / 100 || '%' AS amount_pct
    FROM (SELECT *, unnest([1, 7, 30]) AS tier FROM facts)
    GROUP BY tier
)
SELECT max(total) AS orders, max(active) AS active_orders,
       max(late) FILTER (tier = 1) AS dpd1_orders, max(order_pct) FILTER (tier = 1) AS dpd1_order_pct,
       max(late) FILTER (tier = 7) AS dpd7_orders, max(order_pct) FILTER (tier = 7) AS dpd7_order_pct,
       max(late) FILTER (tier = 30) AS dpd30_orders, max(order_pct) FILTER (tier = 30) AS dpd30_order_pct,
       round(max(all_lent) / 100) AS principal, round(max(all_owed) / 100) AS outstanding,
       max(late_amount) FILTER (tier = 1) AS dpd1_amount, max(amount_pct) FILTER (tier = 1) AS dpd1_amount_pct,
       max(late_amount) FILTER (tier = 7) AS dpd7_amount, max(amount_pct) FILTER (tier = 7) AS dpd7_amount_pct,
       max(late_amount) FILTER (tier = 30) AS dpd30_amount, max(amount_pct) FILTER (tier = 30) AS dpd30_amount_pct
FROM tiers
