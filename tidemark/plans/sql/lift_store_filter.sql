-- The busiest store's delta, then the delta of all stores, each from its own mark.
WITH s AS (SELECT store_id FROM visits GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 1),
n AS (SELECT coalesce(max(_batch), 0) AS n FROM visit_log),
m AS (SELECT store_id, max(updated_at) AS w FROM visit_log GROUP BY store_id),
one AS (SELECT v.* EXCLUDE (channel) REPLACE (coalesce(v.updated_at, 0) AS updated_at) FROM visits v LEFT JOIN m ON m.store_id = v.store_id
        WHERE v.store_id IN (SELECT store_id FROM s) AND (v.updated_at >= coalesce(w, 0) OR (v.updated_at IS NULL AND v.created_at >= coalesce(w, 0)))),
later AS (SELECT store_id, max(w) AS w FROM (SELECT * FROM m UNION ALL SELECT store_id, updated_at FROM one) GROUP BY store_id)
SELECT one.*, n + 1 AS _batch FROM one, n
UNION ALL SELECT v.* EXCLUDE (channel) REPLACE (coalesce(v.updated_at, 0) AS updated_at), n + 2 FROM visits v LEFT JOIN later ON later.store_id = v.store_id, n WHERE (v.updated_at >= coalesce(w, 0) OR (v.updated_at IS NULL AND v.created_at >= coalesce(w, 0)))
