-- Validity interval of every distinct member version.
SELECT id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current,
       name, org_id, profile_name
FROM (SELECT DISTINCT * FROM members)
