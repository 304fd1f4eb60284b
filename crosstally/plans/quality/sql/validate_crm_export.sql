WITH judged AS (
    SELECT *, CASE WHEN deal_id IS NULL THEN 'no_deal_id'
                   WHEN date IS NULL THEN 'no_date'
                   WHEN hostname IS NULL THEN 'no_host'
                   WHEN lead_date > date THEN 'lead_after_date'
                   WHEN row_number() OVER (PARTITION BY to_json(whole_row)) > 1 THEN 'repeat'
                   ELSE 'ok' END AS verdict
    FROM {{ crm_with_hostname }} AS whole_row
)
SELECT exported_at::DATE AS export_day, verdict, count(*) AS row_count,
       count(*) FILTER (utm_source = 'adwords') AS paid_rows
FROM judged
GROUP BY ALL
