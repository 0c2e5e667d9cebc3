-- Per topic partition: messages, tombstones, malformed payloads, last offset, worst delay.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
v AS (SELECT * FROM f WHERE valid)
SELECT partition_no, count(*) AS messages, count(*) FILTER (WHERE payload IS NULL) AS tombstones,
       count(*) FILTER (WHERE payload IS NOT NULL AND NOT valid) AS malformed, max(log_offset) AS last_offset,
       max(CASE WHEN valid THEN epoch_us(published_at) // 1000 - ts_ms END) AS max_delay_ms
FROM f GROUP BY partition_no
