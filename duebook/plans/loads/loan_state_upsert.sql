SELECT order_id, user_id, min(snapshot_date) OVER (PARTITION BY order_id) AS first_seen_on,
       snapshot_date AS last_seen_on, outstanding_cents, dpd
FROM loan_snapshots
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY snapshot_date DESC, outstanding_cents DESC NULLS LAST, dpd DESC NULLS LAST, user_id DESC NULLS LAST
)
