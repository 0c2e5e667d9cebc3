-- Committed mark: the 'visits' commit with the greatest _batch, ties by latest commit.
WITH c AS (SELECT watermark AS w, _batch FROM sync_marks WHERE table_name = 'visits' AND _batch IS NOT NULL
           ORDER BY _batch DESC, updated_at DESC NULLS LAST, watermark DESC LIMIT 1),
m AS (SELECT coalesce((SELECT w FROM c), 0) AS w, coalesce((SELECT _batch FROM c), 0) + 1 AS b)
SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, coalesce(updated_at, 0) AS updated_at, expired, expires_at, order_id, CAST(coalesce(is_deleted, 0) AS SMALLINT) AS is_deleted, CAST(coalesce(is_fraud, 0) AS SMALLINT) AS is_fraud, sync_mechanism, is_bulk_points, CAST(m.b AS BIGINT) AS _batch FROM visits, m WHERE (updated_at >= m.w OR (updated_at IS NULL AND created_at >= m.w))
