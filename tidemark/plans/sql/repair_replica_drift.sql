-- Ids whose row differs between the source and the resolved replica.
WITH s AS (SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, coalesce(updated_at, 0) AS updated_at, expired, expires_at, order_id, is_deleted, is_fraud, sync_mechanism, is_bulk_points FROM visits), r AS (SELECT * EXCLUDE (rn, _batch) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT coalesce(s.id, r.id) AS id, CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'changed' END AS issue,
       s.updated_at AS source_version, r.updated_at AS replica_version
FROM s FULL JOIN r ON s.id = r.id WHERE row(s) IS DISTINCT FROM row(r)
