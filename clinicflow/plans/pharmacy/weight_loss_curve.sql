WITH starts AS (
  SELECT o.client_id, lower(split_part(d.english_name, ' ', 1)) AS drug, min(o.order_date) AS start
  FROM dispensings d JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'saxenda|rybelsus|ozempic|wegovy|mounjaro', 'i')
    AND d.returned IS NOT TRUE AND o.client_id IS NOT NULL
  GROUP BY ALL
), weights AS (
  SELECT id, member_id AS client_id, date, CAST(raw AS DOUBLE) AS weight
  FROM (SELECT DISTINCT id, member_id, date, CASE WHEN json_valid(data) THEN json_extract_string(data, '$.weight') END AS raw
        FROM measurements WHERE provider = 'InBody' AND date IS NOT NULL)
  WHERE regexp_full_match(raw, '[0-9]+([.][0-9]+)?') AND CAST(raw AS DOUBLE) > 0
), baselines AS (
  SELECT client_id, drug, start, weight AS baseline FROM starts JOIN weights USING (client_id) WHERE date <= start
  QUALIFY row_number() OVER (PARTITION BY client_id, drug ORDER BY date DESC, id DESC) = 1
), later AS (
  SELECT client_id, drug, CAST((date - start) // 28 AS INTEGER) AS period, baseline, weight
  FROM baselines JOIN weights USING (client_id) WHERE date > start
  QUALIFY row_number() OVER (PARTITION BY client_id, drug, (date - start) // 28 ORDER BY date DESC, id DESC) = 1
)
SELECT drug, period, count(*) AS clients, avg(100 * (weight - baseline) / baseline) AS mean_change_pct
FROM later GROUP BY drug, period
