-- Nearest-rank percentiles by brute force: the value at rank ceil(q * n).
WITH d AS (SELECT CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS created_month, updated_at - created_at AS d FROM visits
           WHERE created_at IS NOT NULL AND updated_at IS NOT NULL AND updated_at >= created_at),
r AS (SELECT created_month, d, row_number() OVER (PARTITION BY created_month ORDER BY d) AS rk,
             count(*) OVER (PARTITION BY created_month) AS n FROM d)
SELECT created_month, max(n) AS rows,
       max(d) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_ms,
       max(d) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_ms,
       max(d) AS max_ms
FROM r GROUP BY created_month
