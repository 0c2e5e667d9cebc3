-- Log rows of months at or after the month 90 days before the latest creation time.
WITH t AS (SELECT CAST(year(epoch_ms(coalesce(max(created_at) - CAST(7776000000 AS BIGINT), 0))) * 100 + month(epoch_ms(coalesce(max(created_at) - CAST(7776000000 AS BIGINT), 0))) AS INTEGER) AS min_month FROM visit_log)
SELECT l.* FROM visit_log l, t WHERE CAST(year(epoch_ms(coalesce(l.created_at, 0))) * 100 + month(epoch_ms(coalesce(l.created_at, 0))) AS INTEGER) >= t.min_month
