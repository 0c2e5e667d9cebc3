-- Newest source and replicated version per store.
WITH s AS (SELECT store_id, max(coalesce(updated_at, 0)) AS source_version FROM visits GROUP BY store_id),
r AS (SELECT store_id, max(updated_at) AS replica_version FROM visit_log GROUP BY store_id)
SELECT coalesce(s.store_id, r.store_id) AS store_id, s.source_version, r.replica_version,
       s.source_version - r.replica_version AS lag_ms
FROM s FULL OUTER JOIN r ON s.store_id = r.store_id
