-- Current rows not removed by a delete entry at or after their version.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT * FROM cur WHERE NOT EXISTS (SELECT 1 FROM visit_deletes d WHERE d.id = cur.id AND d.version >= cur.updated_at)
