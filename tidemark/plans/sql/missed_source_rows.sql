-- Source rows absent from the replica or newer than its current version.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1),
m AS (SELECT coalesce(max(updated_at), 0) AS w FROM visit_log)
SELECT v.id, v.updated_at AS source_version, cur.updated_at AS target_version,
       CASE WHEN cur.id IS NULL THEN 'absent' ELSE 'stale' END AS reason,
       coalesce(v.updated_at, 0) < m.w AS below_mark
FROM visits v LEFT JOIN cur ON cur.id = v.id, m
WHERE cur.id IS NULL OR cur.updated_at < coalesce(v.updated_at, 0)
