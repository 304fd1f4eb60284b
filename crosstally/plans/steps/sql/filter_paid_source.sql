SELECT * FROM crm_export WHERE utm_source = 'adwords'
