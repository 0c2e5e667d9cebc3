-- All versions after run 289, and of each id the latest one until then.
SELECT * FROM visit_log WHERE _batch > 289
UNION ALL
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log WHERE _batch <= 289) WHERE rn = 1
