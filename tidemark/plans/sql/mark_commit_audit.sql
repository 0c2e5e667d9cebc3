-- Runs of the log or of the 'visits' commits, with counts and marks.
WITH c AS (SELECT * FROM sync_marks WHERE table_name = 'visits' AND _batch IS NOT NULL),
cl AS (SELECT _batch, watermark FROM (SELECT *, row_number() OVER (PARTITION BY _batch ORDER BY updated_at DESC NULLS LAST, watermark DESC) AS rn FROM c) WHERE rn = 1),
cb AS (SELECT _batch, count(*) AS commits FROM c GROUP BY _batch),
lb AS (SELECT _batch, count(*) AS log_rows FROM visit_log GROUP BY _batch),
allb AS (SELECT _batch FROM cb UNION SELECT _batch FROM lb)
SELECT a._batch, coalesce(lb.log_rows, 0) AS log_rows, coalesce(cb.commits, 0) AS commits, cl.watermark AS committed_watermark,
       (SELECT max(updated_at) FROM visit_log v WHERE v._batch <= a._batch) AS log_mark
FROM allb a LEFT JOIN lb USING (_batch) LEFT JOIN cb USING (_batch) LEFT JOIN cl USING (_batch)
