-- One-day windows of current rows by creation time.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _batch DESC) AS rn FROM visit_log) WHERE rn = 1)
SELECT epoch_ms(floor(created_at / 86400000)::BIGINT * 86400000) AS window_start,
       epoch_ms(floor(created_at / 86400000)::BIGINT * 86400000 + 86400000) AS window_end,
       count(*) AS visits, sum(points) AS total_points, sum(receipt) AS total_receipt
FROM cur WHERE created_at IS NOT NULL GROUP BY 1, 2
