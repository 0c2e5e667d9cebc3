-- Runs of offsets between readable messages; a message before the first and after the last offset closes them.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op, CASE WHEN ok THEN CAST(payload->>'$.ts_ms' AS BIGINT) END AS ts_ms,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e),
o AS (SELECT partition_no AS p, log_offset AS o, bool_or(payload IS NULL OR valid) AS ok, min(published_at) AS t FROM f GROUP BY ALL),
r AS (SELECT p, o, t FROM o WHERE ok UNION ALL SELECT p, min(o) - 1, NULL FROM o GROUP BY p UNION ALL SELECT p, max(o) + 1, NULL FROM o GROUP BY p),
g AS (SELECT *, lead(o) OVER (PARTITION BY p ORDER BY o) AS nxt, lead(t) OVER (PARTITION BY p ORDER BY o) AS nt FROM r),
u AS (SELECT g.p, g.o, g.nxt, g.t, g.nt, count(b.o) AS bad FROM g LEFT JOIN o b ON b.p = g.p AND NOT b.ok AND b.o > g.o AND b.o < g.nxt WHERE g.nxt - g.o > 1 GROUP BY ALL)
SELECT p AS partition_no, o + 1 AS first_offset, nxt - 1 AS last_offset, nxt - o - 1 - bad AS absent, bad AS unreadable, t AS published_after, nt AS published_before FROM u
