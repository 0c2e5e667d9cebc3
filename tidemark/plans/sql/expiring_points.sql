-- Points expiring within 30 days of the latest creation time, per customer.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1), live AS (SELECT * FROM cur WHERE is_deleted = 0), t AS (SELECT max(created_at) AS t FROM visit_log)
SELECT customer_id, count(*) AS visits, sum(remaining) AS points_expiring, min(expires_at) AS earliest_expiry
FROM live, t WHERE remaining > 0 AND (expired IS NULL OR expired = 0)
  AND expires_at >= t.t AND expires_at < t.t + CAST(2592000000 AS BIGINT)
GROUP BY customer_id
