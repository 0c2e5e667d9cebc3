-- Stored versions, current rows and exact distinct ids.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT (SELECT count(*) FROM visit_log) AS log_rows,
       (SELECT count(*) FROM cur) AS current_rows,
       (SELECT count(DISTINCT id) FROM visit_log) AS distinct_ids
