WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, regexp_extract(payload, '"device_key","value":"([0-9a-f]+)"', 1) AS device
    FROM decision_log
    WHERE user_id IS NOT NULL AND device <> ''
), reached(user_id, hops, nearest_defaulter) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM repayments WHERE dpd >= 30 AND user_id IS NOT NULL
    UNION ALL
    SELECT b.user_id, min(hops) + 1, min(nearest_defaulter)
    FROM reached JOIN links a USING (user_id) JOIN links b USING (device)
    WHERE b.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY b.user_id
)
SELECT * FROM reached WHERE hops > 0
