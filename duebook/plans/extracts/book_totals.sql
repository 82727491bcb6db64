SELECT count(*) AS loan_rows, sum(principal_cents)::BIGINT AS principal_cents,
       sum(outstanding_cents)::BIGINT AS outstanding_cents, max(dpd) AS max_dpd
FROM (${loans_on_day})
