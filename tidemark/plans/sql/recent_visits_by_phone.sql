-- Three most recently updated current visits of the busiest non-NULL phone.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1),
p AS (SELECT phone_number FROM cur WHERE phone_number IS NOT NULL GROUP BY phone_number
      ORDER BY count(*) DESC, phone_number LIMIT 1)
SELECT id, phone_number, points, updated_at FROM cur
WHERE phone_number = (SELECT phone_number FROM p)
ORDER BY updated_at DESC NULLS LAST, id LIMIT 3
