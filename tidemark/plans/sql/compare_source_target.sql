-- Per creation month: counts and version pairs missing or extra in the replica.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1),
s AS (SELECT id, coalesce(updated_at, 0) AS v, CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS mo FROM visits),
t AS (SELECT id, updated_at AS v, CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS mo FROM cur),
sm AS (SELECT mo, count(*) AS n FROM s GROUP BY mo), tm AS (SELECT mo, count(*) AS n FROM t GROUP BY mo),
mi AS (SELECT mo, count(*) AS n FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = s.id AND t.v = s.v) GROUP BY mo),
ex AS (SELECT mo, count(*) AS n FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE t.id = s.id AND t.v = s.v) GROUP BY mo),
mos AS (SELECT mo FROM sm UNION SELECT mo FROM tm)
SELECT mos.mo AS created_month, coalesce(sm.n, 0) AS source_rows, coalesce(tm.n, 0) AS target_rows,
       coalesce(mi.n, 0) AS missing_in_target, coalesce(ex.n, 0) AS extra_in_target,
       coalesce(mi.n, 0) = 0 AND coalesce(ex.n, 0) = 0 AND coalesce(sm.n, 0) = coalesce(tm.n, 0) AS in_sync
FROM mos LEFT JOIN sm USING (mo) LEFT JOIN tm USING (mo) LEFT JOIN mi USING (mo) LEFT JOIN ex USING (mo)
