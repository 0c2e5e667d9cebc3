-- Every source row (all months), whatever its times, as the next batch.
WITH m AS (SELECT coalesce(max(updated_at), 0) AS w, coalesce(max(_batch), 0) + 1 AS b FROM visit_log)
SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, coalesce(updated_at, 0) AS updated_at, expired, expires_at, order_id, CAST(coalesce(is_deleted, 0) AS SMALLINT) AS is_deleted, CAST(coalesce(is_fraud, 0) AS SMALLINT) AS is_fraud, sync_mechanism, is_bulk_points, CAST(m.b AS BIGINT) AS _batch FROM visits, m
