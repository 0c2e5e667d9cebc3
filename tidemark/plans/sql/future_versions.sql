-- Rows of the source or log with a version after the latest source creation time.
WITH n AS (SELECT max(created_at) AS now_ms FROM visits)
SELECT 'visits' AS table_name, id, updated_at, created_at FROM visits, n WHERE updated_at > n.now_ms
UNION ALL
SELECT 'visit_log', id, updated_at, created_at FROM visit_log, n WHERE updated_at > n.now_ms
