-- The ordinary reconciliation, over copies of the two tables that hold canonical hosts.
WITH canonical_crm AS {{ canonical_crm }}, canonical_analytics AS {{ canonical_analytics }}
SELECT *
FROM (
    WITH crm_export AS (FROM canonical_crm), analytics_history AS (FROM canonical_analytics)
    SELECT * FROM {{ reconcile_deals }}
)
