-- Top five stores by points per creation month, ties sharing a rank.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1), live AS (SELECT * FROM cur WHERE is_deleted = 0),
g AS (SELECT CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS created_month, store_id, coalesce(sum(points), 0.0) AS total_points
      FROM live WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY created_month ORDER BY total_points DESC) AS INTEGER) AS store_rank FROM g)
SELECT * FROM r WHERE store_rank <= 5
