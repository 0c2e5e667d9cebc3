-- Lapsed visits become expired with version T = greatest created_at.
WITH t AS (SELECT max(created_at) AS t FROM visits)
SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at,
       CASE WHEN expires_at < t.t AND (expired IS NULL OR expired <> 1) THEN t.t ELSE updated_at END AS updated_at,
       CASE WHEN expires_at < t.t AND (expired IS NULL OR expired <> 1) THEN 1 ELSE expired END AS expired,
       expires_at, order_id, is_deleted, is_fraud, sync_mechanism, is_bulk_points, channel
FROM visits, t
