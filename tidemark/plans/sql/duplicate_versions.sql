-- Ids stored more than once in the raw log.
SELECT id, count(*) AS versions FROM visit_log GROUP BY id HAVING count(*) > 1
ORDER BY versions DESC, id
