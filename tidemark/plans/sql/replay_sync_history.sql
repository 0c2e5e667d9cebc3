-- Brute force: the state after every run, compared with the state after the previous run.
WITH bs AS (SELECT DISTINCT _batch AS b FROM visit_log),
st AS (SELECT bs.b, l.id, l.updated_at,
              row_number() OVER (PARTITION BY bs.b, l.id ORDER BY l.updated_at DESC, l._batch DESC) AS rn
       FROM bs JOIN visit_log l ON l._batch <= bs.b),
s AS (SELECT b, id, updated_at FROM st WHERE rn = 1),
pb AS (SELECT b, lag(b) OVER (ORDER BY b) AS prev FROM bs),
ch AS (SELECT s.b, count(*) AS changed_ids FROM s JOIN pb ON pb.b = s.b
       LEFT JOIN s p ON p.b = pb.prev AND p.id = s.id
       WHERE p.id IS NULL OR p.updated_at <> s.updated_at GROUP BY s.b),
n AS (SELECT b, count(*) AS current_rows FROM s GROUP BY b),
r AS (SELECT _batch AS b, count(*) AS rows_in_batch FROM visit_log GROUP BY _batch)
SELECT r.b AS _batch, r.rows_in_batch, n.current_rows, coalesce(ch.changed_ids, 0) AS changed_ids,
       (SELECT max(updated_at) FROM visit_log v WHERE v._batch <= r.b) AS mark_after
FROM r JOIN n USING (b) LEFT JOIN ch USING (b)
