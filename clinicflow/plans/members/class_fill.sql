-- Registrations and cancellations per group class.
SELECT group_class_id, min(started_at) AS started_at, min(finished_at) AS finished_at,
       count(*) AS enrolments,
       count(DISTINCT CASE WHEN aasm_state = 'registered' THEN client_id END) AS registered,
       count(*) FILTER (WHERE aasm_state = 'cancelled') AS cancelled
FROM class_enrolments GROUP BY group_class_id
