-- Status of every distinct reading: the first failing check, else accepted.
SELECT id, member_id, provider, date,
       CASE WHEN member_id IS NULL THEN 'no_member'
            WHEN date IS NULL THEN 'no_date'
            WHEN NOT coalesce(json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) THEN 'bad_json'
            WHEN provider NOT IN ('InBody', 'soft_bio') THEN 'unknown_provider'
            ELSE 'accepted' END AS status
FROM (SELECT DISTINCT * FROM measurements)
