-- State after run B = half of the last run number.
WITH b AS (SELECT max(_batch) // 2 AS b1 FROM visit_log),
s AS (SELECT * EXCLUDE (rn) FROM (SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY l.updated_at DESC, l._batch DESC) AS rn FROM visit_log l WHERE l._batch <= (SELECT b1 FROM b)) WHERE rn = 1)
SELECT * FROM s
