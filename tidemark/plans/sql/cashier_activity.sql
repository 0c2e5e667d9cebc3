-- Per branch and cashier over live current rows.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1), live AS (SELECT * FROM cur WHERE is_deleted = 0)
SELECT branch_id, cashier_id, count(*) AS visits, sum(receipt) AS total_receipt, avg(receipt) AS avg_receipt
FROM live GROUP BY branch_id, cashier_id
