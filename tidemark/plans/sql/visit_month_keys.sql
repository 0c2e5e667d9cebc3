-- UTC YYYYMM of created_at, 197001 for NULL.
SELECT id, created_at,
       CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS created_month
FROM visits
