-- (id, version) pairs stored more than once.
WITH d AS (SELECT id, updated_at, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM visit_log) GROUP BY id, updated_at),
g AS (SELECT id, updated_at, count(*) AS copies, count(DISTINCT _batch) AS batches FROM visit_log GROUP BY id, updated_at HAVING count(*) > 1)
SELECT g.id, g.updated_at, g.copies, g.batches, g.copies - d.distinct_rows AS exact_copies
FROM g JOIN d ON d.id = g.id AND d.updated_at = g.updated_at
