WITH activity AS (
  SELECT client_id, date AS day, 'visit' AS kind FROM (SELECT DISTINCT id, client_id, date FROM visits WHERE state = 2)
  UNION ALL SELECT client_id, order_date, 'order' FROM clinic_orders WHERE state <> 900
  UNION ALL SELECT o.client_id, CAST(d.created_at + INTERVAL 8 HOUR AS DATE), 'dispensing'
            FROM dispensings d JOIN clinic_orders o ON o.id = d.order_id
  UNION ALL SELECT member_id, date, 'reading' FROM (SELECT DISTINCT id, member_id, date FROM measurements)
  UNION ALL SELECT client_id, CAST(started_at + INTERVAL 8 HOUR AS DATE), 'class'
            FROM class_enrolments WHERE aasm_state = 'registered'
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY day, kind) AS place,
         lag(day) OVER (PARTITION BY client_id ORDER BY day, kind) AS before
  FROM activity WHERE client_id IS NOT NULL AND day IS NOT NULL
), starts AS (
  SELECT client_id, place, row_number() OVER (PARTITION BY client_id ORDER BY place) AS episode
  FROM ordered WHERE before IS NULL OR day > before + INTERVAL 6 MONTH
)
SELECT a.client_id, CAST(s.episode AS INTEGER) AS episode, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS active_days,
       count(*) FILTER (kind = 'visit') AS visits, count(*) FILTER (kind = 'order') AS orders,
       count(*) FILTER (kind = 'dispensing') AS dispensings, count(*) FILTER (kind = 'reading') AS readings,
       count(*) FILTER (kind = 'class') AS classes
FROM ordered a ASOF JOIN starts s ON s.client_id = a.client_id AND s.place <= a.place
GROUP BY a.client_id, s.episode
