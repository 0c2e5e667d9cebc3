-- Kept, timely events per 30-minute window of ts_ms and op.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
v AS (SELECT * FROM f WHERE valid),
k AS (SELECT partition_no, log_offset, published_at, img->>'$.id' AS id, op, ts_ms, epoch_us(published_at) // 1000 - ts_ms AS delay_ms,
             row_number() OVER (PARTITION BY payload ORDER BY published_at, partition_no, log_offset) AS rn FROM v),
kept AS (SELECT * FROM k WHERE rn = 1)
SELECT epoch_ms((ts_ms // 1800000) * 1800000) AS window_start, op, count(*) AS events
FROM kept WHERE delay_ms <= 600000 GROUP BY 1, 2
