-- Ids where the stream-applied replica and the source differ.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
v AS (SELECT * FROM f WHERE valid),
init AS (SELECT * EXCLUDE (rn, _batch) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log WHERE _batch = 1) WHERE rn = 1),
ev AS (SELECT img->>'$.id' AS id, img->>'$.phone_number' AS phone_number, CAST(img->>'$.seen' AS INTEGER) AS seen, CAST(img->>'$.state' AS INTEGER) AS state, CAST(img->>'$.points' AS DOUBLE) AS points, CAST(img->>'$.receipt' AS DOUBLE) AS receipt, img->>'$.countryCode' AS countryCode, CAST(img->>'$.remaining' AS DOUBLE) AS remaining, img->>'$.customer_id' AS customer_id, img->>'$.branch_id' AS branch_id, img->>'$.store_id' AS store_id, img->>'$.cashier_id' AS cashier_id, CAST(img->>'$.created_at' AS BIGINT) AS created_at, CAST(img->>'$.updated_at' AS BIGINT) AS updated_at, CAST(img->>'$.expired' AS INTEGER) AS expired, CAST(img->>'$.expires_at' AS BIGINT) AS expires_at, img->>'$.order_id' AS order_id, CAST(img->>'$.is_deleted' AS SMALLINT) AS is_deleted, CAST(img->>'$.is_fraud' AS SMALLINT) AS is_fraud, img->>'$.sync_mechanism' AS sync_mechanism, img->>'$.is_bulk_points' AS is_bulk_points, op, ts_ms FROM v),
allr AS (SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, updated_at, expired, expires_at, order_id, is_deleted, is_fraud, sync_mechanism, is_bulk_points, updated_at AS ver, CAST(NULL AS BIGINT) AS ts_ms, false AS del FROM init
         UNION ALL
         SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at,
                coalesce(updated_at, 0), expired, expires_at, order_id, coalesce(is_deleted, 0), coalesce(is_fraud, 0), sync_mechanism, is_bulk_points,
                CASE WHEN op = 'd' THEN ts_ms ELSE coalesce(updated_at, 0) END, ts_ms, op = 'd' FROM ev),
top AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ver DESC, ts_ms DESC NULLS LAST, del DESC) AS rn FROM allr),
state AS (SELECT id, phone_number, seen, state, points, receipt, countryCode, remaining, customer_id, branch_id, store_id, cashier_id, created_at, updated_at, expired, expires_at, order_id, is_deleted, is_fraud, sync_mechanism, is_bulk_points FROM top WHERE rn = 1 AND NOT del),
s AS (SELECT id, coalesce(updated_at, 0) AS source_version FROM visits)
SELECT coalesce(state.id, s.id) AS id,
       CASE WHEN state.id IS NULL THEN 'missing_in_stream' WHEN s.id IS NULL THEN 'extra_in_stream' ELSE 'version_differs' END AS issue,
       state.updated_at AS stream_version, s.source_version
FROM state FULL OUTER JOIN s ON s.id = state.id
WHERE state.id IS NULL OR s.id IS NULL OR state.updated_at <> s.source_version
