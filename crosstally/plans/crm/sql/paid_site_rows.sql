-- The CRM rows that get reconciled.
SELECT *
FROM {{ crm_with_hostname }}
WHERE utm_source = 'adwords' AND hostname IS NOT NULL AND date IS NOT NULL
