-- Top 10 phones by total current points.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT phone_number, count(*) AS visits, sum(points) AS total_points
FROM cur GROUP BY phone_number
ORDER BY total_points DESC NULLS LAST, phone_number ASC NULLS LAST
LIMIT 10
