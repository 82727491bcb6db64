WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, regexp_extract(payload, '"device_key","value":"([0-9a-f]+)"', 1) AS device
    FROM decision_log
    WHERE user_id IS NOT NULL AND device <> ''
), neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (device) WHERE a.user_id <> b.user_id
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM neighbours GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (user_id)
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device) AS ring_devices,
           count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM repayments WHERE dpd >= 30))
               AS ring_dpd30_users
    FROM members JOIN links USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, rings.* FROM members JOIN rings USING (ring_id)
