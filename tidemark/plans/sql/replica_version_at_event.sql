-- Per change event, the last committed run when it was published and the greatest version copied until that run.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
v AS (SELECT partition_no, log_offset, published_at, img->>'$.id' AS id, CASE WHEN op = 'd' THEN ts_ms ELSE coalesce(CAST(img->>'$.updated_at' AS BIGINT), 0) END AS event_version FROM f WHERE valid),
c AS (SELECT _batch AS b, min(updated_at) AS done FROM sync_marks WHERE table_name = 'visits' AND _batch IS NOT NULL AND updated_at IS NOT NULL GROUP BY _batch),
h AS (SELECT v.*, (SELECT max(b) FROM c WHERE done <= published_at) AS replica_batch FROM v)
SELECT partition_no, log_offset, h.id, event_version, replica_batch, max(l.updated_at) AS replica_version
FROM h LEFT JOIN visit_log l ON l.id = h.id AND l._batch <= replica_batch GROUP BY ALL
