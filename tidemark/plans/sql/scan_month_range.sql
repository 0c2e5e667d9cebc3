-- Log rows created in the 30 days before the latest creation time.
WITH t AS (SELECT max(created_at) AS hi, max(created_at) - CAST(2592000000 AS BIGINT) AS lo FROM visit_log)
SELECT l.* FROM visit_log l, t WHERE l.created_at >= t.lo AND l.created_at < t.hi
