-- Changes since the middle run, as full new rows with a change type.
WITH b AS (SELECT max(_batch) // 2 AS b1, max(_batch) AS b2 FROM visit_log),
s1 AS (SELECT * EXCLUDE (rn) FROM (SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY l.updated_at DESC, l._batch DESC) AS rn FROM visit_log l WHERE l._batch <= (SELECT b1 FROM b)) WHERE rn = 1), s2 AS (SELECT * EXCLUDE (rn) FROM (SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY l.updated_at DESC, l._batch DESC) AS rn FROM visit_log l WHERE l._batch <= (SELECT b2 FROM b)) WHERE rn = 1)
SELECT s2.*, CASE WHEN s1.id IS NULL THEN 'insert'
                  WHEN s2.is_deleted = 1 AND s1.is_deleted IS DISTINCT FROM 1 THEN 'soft_delete'
                  ELSE 'update' END AS change_type
FROM s2 LEFT JOIN s1 ON s1.id = s2.id WHERE s1.id IS NULL OR s1.updated_at <> s2.updated_at
