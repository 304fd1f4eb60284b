SELECT exported_at::DATE AS export_day,
       count(*) AS row_count,
       count(deal_id) AS deal_rows,
       count(*) FILTER (click_id IS NULL) AS null_click_ids,
       count(*) FILTER (click_id = '') AS empty_click_ids
FROM crm_export
GROUP BY ALL
