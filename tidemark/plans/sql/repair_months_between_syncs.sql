-- August 2025 reloaded as one batch, then the regular delta from the mark before the repair.
WITH m AS (SELECT coalesce(max(updated_at), 0) AS w, coalesce(max(_batch), 0) AS n FROM visit_log)
SELECT v.* EXCLUDE (channel) REPLACE (coalesce(v.updated_at, 0) AS updated_at), n + 1 AS _batch FROM visits v, m WHERE CAST(year(epoch_ms(coalesce(v.created_at, 0))) * 100 + month(epoch_ms(coalesce(v.created_at, 0))) AS INTEGER) = 202508
UNION ALL SELECT v.* EXCLUDE (channel) REPLACE (coalesce(v.updated_at, 0) AS updated_at), n + 2 FROM visits v, m WHERE (v.updated_at >= w OR (v.updated_at IS NULL AND v.created_at >= w))
