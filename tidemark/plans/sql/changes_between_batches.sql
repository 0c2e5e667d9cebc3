-- Ids whose state changed between the middle run and the last run.
WITH b AS (SELECT max(_batch) // 2 AS b1, max(_batch) AS b2 FROM visit_log),
s1 AS (SELECT * EXCLUDE (rn) FROM (SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY l.updated_at DESC, l._batch DESC) AS rn FROM visit_log l WHERE l._batch <= (SELECT b1 FROM b)) WHERE rn = 1), s2 AS (SELECT * EXCLUDE (rn) FROM (SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY l.updated_at DESC, l._batch DESC) AS rn FROM visit_log l WHERE l._batch <= (SELECT b2 FROM b)) WHERE rn = 1)
SELECT s2.id, CASE WHEN s1.id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       s1.updated_at AS old_updated_at, s2.updated_at AS new_updated_at, s1.points AS old_points, s2.points AS new_points,
       s1.is_deleted AS old_is_deleted, s2.is_deleted AS new_is_deleted
FROM s2 LEFT JOIN s1 ON s1.id = s2.id WHERE s1.id IS NULL OR s1.updated_at <> s2.updated_at
