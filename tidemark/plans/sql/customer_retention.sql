-- Customers of each cohort month with a live visit so many months later.
WITH c AS (SELECT DISTINCT customer_id, year(epoch_ms(created_at)) * 12 + month(epoch_ms(created_at)) - 1 AS k
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1 AND is_deleted = 0 AND created_at IS NOT NULL),
f AS (SELECT customer_id, min(k) AS f FROM c GROUP BY customer_id),
z AS (SELECT f, count(*) AS z FROM f GROUP BY f)
SELECT CAST(f // 12 * 100 + f % 12 + 1 AS INTEGER) AS cohort_month, CAST(k - f AS INTEGER) AS months_later, count(*) AS customers,
       any_value(z) AS cohort_customers, count(*) / any_value(z) AS retention
FROM c JOIN f USING (customer_id) JOIN z USING (f) GROUP BY f, k
