SELECT user_id, max(dpd) AS dpd, coalesce(sum(outstanding_cents), 0)::BIGINT AS outstanding_cents,
       coalesce(sum(outstanding_cents) FILTER (dpd >= 1), 0)::BIGINT AS overdue_cents
FROM repayments
WHERE user_id IN (SELECT user_id FROM repayments WHERE dpd >= 30)
GROUP BY user_id
