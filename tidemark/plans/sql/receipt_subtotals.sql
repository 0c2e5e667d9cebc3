-- Receipts per cashier, branch and store and in total, one grouping after the other.
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1 AND is_deleted = 0)
SELECT 'cashier' AS level, store_id, branch_id, cashier_id, count(*) AS visits, sum(receipt) AS total_receipt FROM c GROUP BY ALL
UNION ALL SELECT 'branch', store_id, branch_id, NULL, count(*), sum(receipt) FROM c GROUP BY ALL
UNION ALL SELECT 'store', store_id, NULL, NULL, count(*), sum(receipt) FROM c GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(receipt) FROM c HAVING count(*) > 0
