SELECT deal_id, current_stage, changed_at, exported_at,
       min(date) OVER deal AS first_date,
       bool_or(current_stage IS NOT DISTINCT FROM 'won') OVER deal AS ever_won
FROM crm_export
WHERE deal_id IS NOT NULL
WINDOW deal AS (PARTITION BY deal_id)
QUALIFY row_number() OVER (
    PARTITION BY deal_id
    ORDER BY changed_at DESC NULLS LAST, exported_at DESC, current_stage DESC NULLS LAST
) = 1
