-- NULL counts of NOT NULL columns and duplicated ids.
SELECT 'not_null:id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM visits
UNION ALL SELECT 'not_null:customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM visits
UNION ALL SELECT 'not_null:branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM visits
UNION ALL SELECT 'not_null:store_id', count(*) FILTER (WHERE store_id IS NULL) FROM visits
UNION ALL SELECT 'not_null:cashier_id', count(*) FILTER (WHERE cashier_id IS NULL) FROM visits
UNION ALL SELECT 'not_null:is_deleted', count(*) FILTER (WHERE is_deleted IS NULL) FROM visits
UNION ALL SELECT 'not_null:is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM visits
UNION ALL SELECT 'duplicate_key', count(*) FROM (SELECT id FROM visits WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
