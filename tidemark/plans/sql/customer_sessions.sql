-- Sessions of each customer's live visits; a pause of 30 minutes starts a new one.
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1 AND is_deleted = 0 AND created_at IS NOT NULL),
p AS (SELECT *, lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, id) AS before FROM c),
s AS (SELECT *, count(*) FILTER (before IS NULL OR created_at - before >= 1800000) OVER (PARTITION BY customer_id ORDER BY created_at, id) AS n FROM p)
SELECT customer_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS visits, count(DISTINCT store_id) AS stores, sum(receipt) AS total_receipt
FROM s GROUP BY customer_id, n
