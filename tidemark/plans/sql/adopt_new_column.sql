-- Current state of the log, with the channel that the source holds for the id.
SELECT l.* EXCLUDE (_batch, rn), v.channel FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) l LEFT JOIN visits v ON v.id = l.id WHERE rn = 1
