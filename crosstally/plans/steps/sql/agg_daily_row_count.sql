SELECT metric, today FROM {{ crm_volume_alert }}
