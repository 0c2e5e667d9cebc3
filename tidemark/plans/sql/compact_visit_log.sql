-- Latest version per id: greatest updated_at, then greatest _batch.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT * FROM cur
