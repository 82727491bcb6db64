SELECT *
FROM (SELECT order_id, max(dpd) AS dpd, max(outstanding_cents) AS outstanding_cents FROM (${loans_on_day}) GROUP BY ALL)
WHERE dpd >= 180 AND outstanding_cents > 0
