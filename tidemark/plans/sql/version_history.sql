-- One row per (id, version), with the previous version's values.
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT id, updated_at, lag(updated_at) OVER w AS prev_updated_at, points, lag(points) OVER w AS prev_points,
       remaining, lag(remaining) OVER w AS prev_remaining, state, lag(state) OVER w AS prev_state,
       is_deleted, lag(is_deleted) OVER w AS prev_is_deleted, is_fraud, lag(is_fraud) OVER w AS prev_is_fraud
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
