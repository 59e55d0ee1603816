-- Top-level ancestor and depth of every order line; lines leading into a cycle get NULLs.
WITH RECURSIVE walk AS (
  SELECT id AS start_id, id AS cur, 0 AS steps FROM order_lines
  UNION ALL
  SELECT w.start_id, p.id, w.steps + 1
  FROM walk w JOIN order_lines c ON c.id = w.cur JOIN order_lines p ON p.id = c.parent_id
  WHERE w.steps < (SELECT count(*) FROM order_lines)
), last AS (
  SELECT start_id, arg_max(cur, steps) AS root_line_id, max(steps) AS depth FROM walk GROUP BY start_id
)
SELECT l.id AS order_line_id,
       CASE WHEN last.depth < (SELECT count(*) FROM order_lines) THEN last.root_line_id END AS root_line_id,
       CAST(CASE WHEN last.depth < (SELECT count(*) FROM order_lines) THEN last.depth END AS INTEGER) AS depth
FROM order_lines l JOIN last ON last.start_id = l.id
