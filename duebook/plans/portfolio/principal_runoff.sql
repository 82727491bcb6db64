WITH coming AS (
    SELECT DISTINCT * FROM repayments WHERE outstanding_cents > 0 AND due_on >= DATE '2018-08-01'
), months AS (
    SELECT date_trunc('month', due_on)::DATE AS due_month, count(DISTINCT order_id) AS orders,
           sum(outstanding_cents)::BIGINT AS due_cents,
           sum(if(user_id IN (SELECT user_id FROM repayments WHERE dpd >= 30), outstanding_cents, 0))::BIGINT
               AS at_risk_cents
    FROM coming
    GROUP BY due_month
)
SELECT *, (SELECT coalesce(sum(due_cents), 0) FROM months later WHERE later.due_month > months.due_month)::BIGINT
              AS remaining_cents
FROM months
