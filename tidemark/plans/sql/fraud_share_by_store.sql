-- Fraud share per store over all current rows.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT store_id, count(*) AS visits, count(*) FILTER (WHERE is_fraud = 1) AS fraud_visits,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_share
FROM cur GROUP BY store_id
