SELECT user_id, sum(principal_cents) / 100 AS principal,
       sum(principal_cents) FILTER (order_type <> 250) / 100 AS principal_standard,
       sum(principal_cents) FILTER (order_type = 250) / 100 AS principal_special
FROM (${loans_on_day})
GROUP BY user_id
