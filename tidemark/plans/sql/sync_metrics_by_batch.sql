-- Per run: rows, distinct ids, version range and the running mark.
SELECT _batch, count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(updated_at) AS min_version,
       max(updated_at) AS max_version, max(max(updated_at)) OVER (ORDER BY _batch) AS mark_after
FROM visit_log GROUP BY _batch
