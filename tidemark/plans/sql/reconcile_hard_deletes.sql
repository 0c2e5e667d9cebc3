-- Current ids absent from the source.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT id, updated_at, is_deleted, store_id FROM cur WHERE id NOT IN (SELECT id FROM visits)
