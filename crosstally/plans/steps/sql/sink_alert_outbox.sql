SELECT DATE '2024-03-15' AS as_of, 'volume_drop' AS kind,
       unnest((SELECT list_distinct(list(email)) FROM alert_recipients)) AS recipient,
       diff AS figure, 'alerts@crosstally.example' AS sender, 'Deal tracking alert' AS subject,
       message AS body_html
FROM {{ crm_volume_alert }}
WHERE status = 'drop'
