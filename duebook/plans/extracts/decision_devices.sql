SELECT decision_id, user_id, decided_at, regexp_extract(payload, '"device_key","value":"([0-9a-f]+)"', 1) AS device_key
FROM decision_log
