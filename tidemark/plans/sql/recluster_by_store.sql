-- The log's rows, unchanged.
SELECT * FROM visit_log
