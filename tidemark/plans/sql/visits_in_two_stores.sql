-- Pairs of live visits of one customer in different stores at most 30 minutes apart.
WITH c AS (SELECT id, customer_id, store_id, created_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1 AND is_deleted = 0 AND created_at IS NOT NULL)
SELECT a.id AS first_id, b.id AS second_id, a.customer_id, a.store_id AS first_store, b.store_id AS second_store, b.created_at - a.created_at AS gap_ms
FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.store_id <> b.store_id AND b.created_at - a.created_at BETWEEN 0 AND 1800000
     AND (a.created_at < b.created_at OR a.id < b.id)
