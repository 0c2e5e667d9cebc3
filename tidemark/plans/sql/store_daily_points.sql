-- Per store and UTC day of creation, over live current rows.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1), live AS (SELECT * FROM cur WHERE is_deleted = 0)
SELECT store_id, CAST(epoch_ms(created_at) AS DATE) AS day, count(*) AS visits, count(DISTINCT customer_id) AS customers,
       sum(points) AS total_points, sum(receipt) AS total_receipt
FROM live WHERE created_at IS NOT NULL GROUP BY 1, 2
