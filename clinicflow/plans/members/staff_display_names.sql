-- The four staff display-name rules side by side.
SELECT id,
       CASE WHEN length(nick_name) < 5 THEN last_name WHEN length(nick_name) > 6 THEN first_name
            ELSE nick_name END AS name_history,
       regexp_replace(concat(last_name, first_name), '醫師$|營養師|健康秘書', '') AS name_revenue,
       CASE WHEN length(nick_name) = 5 THEN nick_name WHEN length(last_name) = 5 THEN last_name
            WHEN length(first_name) = 5 THEN first_name
            WHEN nick_name LIKE '%tmpacct%' THEN concat(last_name, first_name)
            ELSE nick_name END AS name_funnel,
       concat(real_name, '醫師') AS name_renewal
FROM staff
