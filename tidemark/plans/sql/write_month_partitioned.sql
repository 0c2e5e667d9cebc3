-- Every log row with its UTC creation month.
SELECT *, CAST(year(epoch_ms(coalesce(created_at, 0))) * 100 + month(epoch_ms(coalesce(created_at, 0))) AS INTEGER) AS created_month FROM visit_log
