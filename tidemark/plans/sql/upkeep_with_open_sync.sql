-- The committed versions up to run 300 and the resumed sync, resolved.
WITH k AS (SELECT * FROM visit_log WHERE _batch <= 300), w AS (SELECT coalesce(max(updated_at), 0) AS w FROM k),
a AS (SELECT * FROM k UNION ALL SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, coalesce(updated_at, 0) AS updated_at, expired, expires_at, order_id, is_deleted, is_fraud, sync_mechanism, is_bulk_points, 301 FROM visits, w WHERE visits.updated_at >= w OR (visits.updated_at IS NULL AND created_at >= w))
SELECT * EXCLUDE (rn, _batch) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM a) WHERE rn = 1
