-- Latest commit per exact table name.
SELECT table_name, watermark, _batch, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at DESC NULLS LAST, _batch DESC NULLS LAST, watermark DESC) AS rn
  FROM sync_marks) WHERE rn = 1
