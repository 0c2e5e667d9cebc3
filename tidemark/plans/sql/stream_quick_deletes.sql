-- Creations and deletions of the same id at most a day apart, both published within an hour.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
v AS (SELECT DISTINCT img->>'$.id' AS id, op, ts_ms, img->>'$.store_id' AS store_id, img->>'$.cashier_id' AS cashier_id
      FROM f WHERE valid AND epoch_us(published_at) // 1000 - ts_ms <= 3600000)
SELECT c.id, c.ts_ms AS created_ms, d.ts_ms AS deleted_ms, min(c.store_id) AS store_id, min(c.cashier_id) AS cashier_id
FROM v c JOIN v d ON c.id = d.id AND c.op = 'c' AND d.op = 'd' AND d.ts_ms - c.ts_ms BETWEEN 0 AND 86400000 GROUP BY ALL
