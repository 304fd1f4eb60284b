SELECT hostname, date, deal_id, click_id FROM {{ paid_site_rows }}
