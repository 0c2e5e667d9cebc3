-- Current visits of the busiest (customer_id, store_id) pair.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1),
k AS (SELECT customer_id, store_id FROM cur GROUP BY customer_id, store_id
      ORDER BY count(*) DESC, customer_id, store_id LIMIT 1)
SELECT cur.* FROM cur JOIN k ON cur.customer_id = k.customer_id AND cur.store_id = k.store_id
