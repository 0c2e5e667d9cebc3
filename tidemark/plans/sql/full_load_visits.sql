-- Every source row eligible at mark 0, as batch 1.
SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, coalesce(updated_at, 0) AS updated_at, expired, expires_at, order_id, CAST(coalesce(is_deleted, 0) AS SMALLINT) AS is_deleted, CAST(coalesce(is_fraud, 0) AS SMALLINT) AS is_fraud, sync_mechanism, is_bulk_points, CAST(1 AS BIGINT) AS _batch FROM visits
WHERE updated_at >= 0 OR (updated_at IS NULL AND created_at >= 0)
