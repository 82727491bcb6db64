SELECT '' AS row_index, TIMESTAMP '2018-08-01 10:00:00' AS modified_at, 1 AS version,
       user_id, max(dpd) AS dpd, sum(outstanding_cents) / 100 AS outstanding
FROM (${loans_on_day})
GROUP BY user_id
