-- The log itself: a new layout leaves its rows as they are.
SELECT * FROM visit_log
