-- Current member rows (latest updated_at per id) with the number of distinct versions.
SELECT m.id, m.updated_at, m.name, m.org_id, m.profile_name, v.versions
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) m
JOIN (SELECT id, count(DISTINCT updated_at) AS versions FROM members GROUP BY id) v ON v.id = m.id
WHERE m.rn = 1
