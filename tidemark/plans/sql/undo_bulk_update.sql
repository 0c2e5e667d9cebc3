-- Visits still at the accident's version, with the values of their latest earlier version.
WITH b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log WHERE updated_at < 1758765600017)
SELECT b.* EXCLUDE (rn, _batch) REPLACE (1759212000000 AS updated_at), v.channel
FROM b JOIN (SELECT id, channel FROM visits WHERE updated_at = 1758765600017) v ON b.id = v.id WHERE rn = 1
