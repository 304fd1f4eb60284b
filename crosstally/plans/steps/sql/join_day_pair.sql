SELECT metric, yesterday, today FROM {{ crm_volume_alert }}
