-- Per table: the latest mark by commit time, the rows at or above it, and the mark afterwards.
WITH mk AS (SELECT table_name, watermark FROM (
              SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at DESC NULLS LAST, _batch DESC NULLS LAST, watermark DESC) AS rn
              FROM sync_marks) WHERE rn = 1),
vm AS (SELECT coalesce((SELECT watermark FROM mk WHERE table_name = 'visits'), 0) AS w),
om AS (SELECT coalesce((SELECT watermark FROM mk WHERE table_name = 'orders'), 0) AS w),
vd AS (SELECT coalesce(updated_at, 0) AS v FROM visits, vm WHERE updated_at >= vm.w OR (updated_at IS NULL AND created_at >= vm.w)),
od AS (SELECT epoch_us(o_orderdate) // 1000 AS v FROM orders, om WHERE epoch_us(o_orderdate) // 1000 >= om.w)
SELECT 'visits' AS table_name, vm.w AS mark_before, (SELECT count(*) FROM vd) AS rows_copied,
       greatest(vm.w, coalesce((SELECT max(v) FROM vd), 0)) AS mark_after, 'ok' AS status FROM vm
UNION ALL
SELECT 'orders', om.w, (SELECT count(*) FROM od), greatest(om.w, coalesce((SELECT max(v) FROM od), 0)), 'ok' FROM om
