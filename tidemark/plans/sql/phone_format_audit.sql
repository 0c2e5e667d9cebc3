-- Non-canonical phone numbers with the first problem that applies.
SELECT id, phone_number, issue FROM (
  SELECT id, phone_number,
    CASE WHEN phone_number IS NULL THEN 'null'
         WHEN regexp_full_match(phone_number, '05[0-9]{8}') THEN NULL
         WHEN regexp_matches(phone_number, '[\t\n\x0B\f\r\x{85}\p{Z}]') THEN 'whitespace'
         WHEN starts_with(phone_number, '+966') OR starts_with(phone_number, '966') THEN 'country_prefix'
         WHEN regexp_matches(regexp_replace(phone_number, '[0-9]', '', 'g'), '\p{Nd}') THEN 'non_ascii_digits'
         ELSE 'other' END AS issue
  FROM visits) WHERE issue IS NOT NULL
