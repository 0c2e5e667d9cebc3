-- Non-NULL payloads that are not valid change envelopes.
WITH m AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM visit_changes),
e AS (SELECT *, CASE WHEN ok THEN payload->>'$.op' END AS op,
             CASE WHEN ok AND payload->>'$.op' = 'd' THEN json_extract(payload, '$.before') WHEN ok THEN json_extract(payload, '$.after') END AS img FROM m),
f AS (SELECT *, CASE WHEN ok AND op IN ('c', 'u', 'd') AND img IS NOT NULL THEN json_type(img) = 'OBJECT' ELSE false END AS valid FROM e)
SELECT partition_no, log_offset, payload FROM f WHERE payload IS NOT NULL AND NOT valid
