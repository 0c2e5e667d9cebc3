-- The three busiest source stores: own mark, rows at or above it, mark afterwards.
WITH s AS (SELECT store_id FROM visits GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 3),
w AS (SELECT s.store_id, coalesce(max(l.updated_at), 0) AS w FROM s LEFT JOIN visit_log l ON l.store_id = s.store_id GROUP BY s.store_id),
c AS (SELECT v.store_id, count(*) AS n, max(coalesce(v.updated_at, 0)) AS top FROM visits v JOIN w USING (store_id)
      WHERE v.updated_at >= w.w OR (v.updated_at IS NULL AND v.created_at >= w.w) GROUP BY v.store_id)
SELECT w.store_id, w.w AS mark_before, coalesce(c.n, 0) AS rows_copied, greatest(w.w, coalesce(c.top, 0)) AS mark_after
FROM w LEFT JOIN c USING (store_id)
