-- The whole source table.
SELECT * FROM visits
