SELECT * FROM crm_export WHERE utm_source = 'adwords' AND click_id IS NULL
