SELECT deal_id, date, url, hostname FROM {{ crm_with_hostname }}
