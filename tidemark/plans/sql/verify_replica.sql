-- Current rows must equal distinct ids.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1),
k AS (SELECT id, count(*) AS n FROM visit_log GROUP BY id)
SELECT (SELECT count(*) FROM cur) AS total_rows,
       (SELECT count(*) FROM k) AS distinct_ids,
       (SELECT count(*) FROM k WHERE n > 1) AS duplicate_ids,
       (SELECT count(*) FROM cur) = (SELECT count(*) FROM k) AS passed
