SELECT date, exported_at::DATE AS export_day, count(*) AS count FROM crm_export GROUP BY ALL
