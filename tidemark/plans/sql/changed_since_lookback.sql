-- Delta since the mark lowered by 60 s (never below 0).
WITH m0 AS (SELECT coalesce(max(updated_at), 0) AS w0 FROM visit_log),
m AS (SELECT greatest(w0 - 60000, 0) AS w FROM m0)
SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, coalesce(updated_at, 0) AS updated_at, expired, expires_at, order_id, CAST(coalesce(is_deleted, 0) AS SMALLINT) AS is_deleted, CAST(coalesce(is_fraud, 0) AS SMALLINT) AS is_fraud, sync_mechanism, is_bulk_points FROM visits, m WHERE (updated_at >= m.w OR (updated_at IS NULL AND created_at >= m.w))
