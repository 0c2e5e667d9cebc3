-- Ids whose stored versions span several creation months.
WITH m AS (SELECT id, CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS mo FROM visit_log)
SELECT id, count(DISTINCT mo) AS months, min(mo) AS first_month, max(mo) AS last_month
FROM m GROUP BY id HAVING count(DISTINCT mo) > 1
