-- Current state of the log without ids that left the source, after one more sync from the mark before the purge.
WITH m AS (SELECT coalesce(max(updated_at), 0) AS w, coalesce(max(_batch), 0) AS n FROM visit_log),
l AS (SELECT * FROM visit_log WHERE id IN (SELECT id FROM visits)
      UNION ALL SELECT v.* EXCLUDE (channel) REPLACE (coalesce(v.updated_at, 0) AS updated_at), n + 1 FROM visits v, m WHERE (v.updated_at >= w OR (v.updated_at IS NULL AND v.created_at >= w)))
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM l) WHERE rn = 1
