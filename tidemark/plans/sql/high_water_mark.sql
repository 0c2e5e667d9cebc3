-- Greatest stored version and the rows exactly at it.
WITH m AS (SELECT coalesce(max(updated_at), 0) AS watermark FROM visit_log)
SELECT m.watermark, (SELECT count(*) FROM visit_log WHERE updated_at = m.watermark) AS rows_at_mark FROM m
