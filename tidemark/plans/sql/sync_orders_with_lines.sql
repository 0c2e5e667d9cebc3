-- Orders from the kept mark on, with the number and price of their lines.
WITH w AS (SELECT coalesce((SELECT watermark FROM sync_marks WHERE table_name = 'orders' ORDER BY updated_at DESC NULLS LAST, watermark DESC LIMIT 1), 0) AS w),
o AS (SELECT o_orderkey, epoch_us(CAST(o_orderdate AS TIMESTAMP)) // 1000 AS version FROM orders)
SELECT CAST(o_orderkey AS BIGINT) AS o_orderkey, version, count(l_orderkey) AS lines, CAST(sum(l_extendedprice) AS DOUBLE) AS total_price
FROM (SELECT o.* FROM o, w WHERE version >= w) q LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey, version
