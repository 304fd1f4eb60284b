SELECT *, lag(current_stage) OVER deal AS expected_stage, lag(changed_at) OVER deal AS preceding_at
FROM (
    SELECT DISTINCT deal_id, changed_at, previous_stage, current_stage
    FROM crm_export
    WHERE deal_id IS NOT NULL AND changed_at IS NOT NULL
)
WINDOW deal AS (
    PARTITION BY deal_id ORDER BY changed_at, previous_stage NULLS FIRST, current_stage NULLS FIRST
)
QUALIFY preceding_at IS NOT NULL AND previous_stage IS DISTINCT FROM expected_stage
