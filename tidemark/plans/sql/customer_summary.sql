-- Per customer over live current rows.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1), live AS (SELECT * FROM cur WHERE is_deleted = 0)
SELECT customer_id, count(*) AS visits, count(DISTINCT store_id) AS stores, sum(points) AS total_points,
       sum(receipt) AS total_receipt, min(created_at) AS first_visit, max(created_at) AS last_visit
FROM live GROUP BY customer_id
