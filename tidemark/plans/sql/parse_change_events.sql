-- Valid change messages as typed rows.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
v AS (SELECT * FROM f WHERE valid)
SELECT img->>'$.id' AS id, img->>'$.phone_number' AS phone_number, CAST(img->>'$.seen' AS INTEGER) AS seen, CAST(img->>'$.state' AS INTEGER) AS state, CAST(img->>'$.points' AS DOUBLE) AS points, CAST(img->>'$.receipt' AS DOUBLE) AS receipt, img->>'$.countryCode' AS countryCode, CAST(img->>'$.remaining' AS DOUBLE) AS remaining, img->>'$.customer_id' AS customer_id, img->>'$.branch_id' AS branch_id, img->>'$.store_id' AS store_id, img->>'$.cashier_id' AS cashier_id, CAST(img->>'$.created_at' AS BIGINT) AS created_at, CAST(img->>'$.updated_at' AS BIGINT) AS updated_at, CAST(img->>'$.expired' AS INTEGER) AS expired, CAST(img->>'$.expires_at' AS BIGINT) AS expires_at, img->>'$.order_id' AS order_id, CAST(img->>'$.is_deleted' AS SMALLINT) AS is_deleted, CAST(img->>'$.is_fraud' AS SMALLINT) AS is_fraud, img->>'$.sync_mechanism' AS sync_mechanism, img->>'$.is_bulk_points' AS is_bulk_points, partition_no, log_offset, published_at, op, ts_ms, img->>'$.channel' AS channel FROM v
