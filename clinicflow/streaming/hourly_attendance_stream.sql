-- Bookings, attendances and cancellations per branch and local (UTC+8) hour of the visit.
SELECT branch_id, date_trunc('hour', time + INTERVAL 8 HOUR) AS hour_start,
       count(*) FILTER (WHERE state IN (1, 2)) AS booked,
       count(*) FILTER (WHERE state = 2) AS attended,
       count(*) FILTER (WHERE state = 4) AS cancelled
FROM (SELECT DISTINCT * FROM visits)
GROUP BY branch_id, date_trunc('hour', time + INTERVAL 8 HOUR)
