SELECT * FROM {{ deal_current_state }}
