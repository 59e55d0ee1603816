-- Share of past first-visit bookings left unattended per branch and local month.
SELECT branch_id, CAST(date_trunc('month', CAST(time + INTERVAL 8 HOUR AS DATE)) AS DATE) AS month,
       count(*) AS bookings, count(*) FILTER (WHERE state = 1) AS no_shows,
       CAST(count(*) FILTER (WHERE state = 1) AS DOUBLE) / count(*) AS no_show_rate
FROM (SELECT DISTINCT * FROM visits)
WHERE service_name LIKE '%初診%' AND state IN (1, 2) AND time <= TIMESTAMP '2026-01-01 00:00:00'
  AND title NOT LIKE '%卡位%'
GROUP BY 1, 2
