SELECT date, count(*) AS count,
       CASE DATE '2024-03-15' - date WHEN 1 THEN 'today' WHEN 2 THEN 'yesterday' END AS role
FROM crm_export
GROUP BY date
