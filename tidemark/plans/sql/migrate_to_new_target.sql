-- Both targets after the same new batch, compared per creation month.
WITH m AS (SELECT least(coalesce(max(updated_at), 0), coalesce(max(updated_at) FILTER (_batch <= 1), 0)) AS w, coalesce(max(_batch), 0) AS n FROM visit_log),
d AS (SELECT v.* EXCLUDE (channel) REPLACE (coalesce(v.updated_at, 0) AS updated_at), n + 1 AS _batch FROM visits v, m WHERE (v.updated_at >= w OR (v.updated_at IS NULL AND v.created_at >= w))),
o AS (SELECT id, updated_at, CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS mon FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM (SELECT * FROM visit_log UNION ALL SELECT * FROM d)) WHERE rn = 1),
t AS (SELECT id, updated_at, CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS mon FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM (SELECT * FROM visit_log WHERE _batch <= 1 UNION ALL SELECT * FROM d)) WHERE rn = 1),
r AS (SELECT mon, 1 AS o, 0 AS t, CASE WHEN (id, updated_at) IN (SELECT (id, updated_at) FROM t) THEN 0 ELSE 1 END AS oo, 0 AS ot FROM o
      UNION ALL SELECT mon, 0, 1, 0, CASE WHEN (id, updated_at) IN (SELECT (id, updated_at) FROM o) THEN 0 ELSE 1 END FROM t)
SELECT mon AS created_month, sum(o) AS old_rows, sum(t) AS new_rows, sum(oo) AS only_old, sum(ot) AS only_new,
       sum(oo) = 0 AND sum(ot) = 0 AND sum(o) = sum(t) AS agree FROM r GROUP BY mon
