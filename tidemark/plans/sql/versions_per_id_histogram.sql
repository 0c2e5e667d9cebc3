-- Ids per number of distinct versions.
SELECT versions, count(*) AS ids FROM (SELECT id, count(DISTINCT updated_at) AS versions FROM visit_log GROUP BY id)
GROUP BY versions
