-- Distinct registrants with names trimmed of U+0020 spaces, without blanks or missing clients.
SELECT DISTINCT client_id, regexp_replace(name, '^ +| +$', '', 'g') AS name
FROM class_enrolments
WHERE client_id IS NOT NULL AND regexp_replace(name, '^ +| +$', '', 'g') <> ''
