-- Ten earliest-created current visits.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT id, phone_number, points, receipt, remaining, state, created_at, updated_at
FROM cur ORDER BY created_at ASC NULLS LAST, id LIMIT 10
