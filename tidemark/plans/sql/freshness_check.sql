-- Lag of the newest version behind the latest creation time, with a one-hour limit.
WITH n AS (SELECT max(created_at) AS now_ms, max(updated_at) AS newest FROM visit_log)
SELECT newest AS newest_version, now_ms - newest AS lag_ms,
       coalesce(now_ms - newest > 3600000, true) AS stale, coalesce(newest > now_ms, false) AS future
FROM n
