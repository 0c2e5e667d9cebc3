-- The three busiest source stores, each against its own mark in the log.
WITH m AS (SELECT coalesce(max(_batch), 0) + 1 AS b FROM visit_log),
s AS (SELECT store_id FROM visits GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 3),
w AS (SELECT s.store_id, coalesce(max(l.updated_at), 0) AS w FROM s LEFT JOIN visit_log l ON l.store_id = s.store_id GROUP BY s.store_id)
SELECT v.id, v.phone_number, v.seen, v.state, v.points, v.receipt, v.countryCode, v.remaining, v.customer_id, v.branch_id, v.store_id, v.cashier_id, v.created_at, coalesce(v.updated_at, 0) AS updated_at, v.expired, v.expires_at, v.order_id, CAST(coalesce(v.is_deleted, 0) AS SMALLINT) AS is_deleted, CAST(coalesce(v.is_fraud, 0) AS SMALLINT) AS is_fraud, v.sync_mechanism, v.is_bulk_points, CAST(m.b AS BIGINT) AS _batch FROM visits v JOIN w USING (store_id), m
WHERE v.updated_at >= w.w OR (v.updated_at IS NULL AND v.created_at >= w.w)
