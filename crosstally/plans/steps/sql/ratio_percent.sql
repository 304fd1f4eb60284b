SELECT * EXCLUDE (status) FROM {{ crm_volume_history }}
