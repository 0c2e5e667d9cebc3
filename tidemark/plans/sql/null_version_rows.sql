-- Source rows without a version, and whether their id is in the log.
SELECT id, created_at, created_at IS NULL AS both_null, id IN (SELECT id FROM visit_log) AS in_log
FROM visits WHERE updated_at IS NULL
