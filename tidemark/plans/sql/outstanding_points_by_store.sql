-- Unspent, unexpired points per store as of the latest creation time.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1), live AS (SELECT * FROM cur WHERE is_deleted = 0), t AS (SELECT max(created_at) AS t FROM visit_log)
SELECT store_id, count(*) AS visits, coalesce(sum(remaining), 0.0) AS outstanding
FROM live, t WHERE (expired IS NULL OR expired = 0) AND (expires_at IS NULL OR expires_at > t.t)
GROUP BY store_id
