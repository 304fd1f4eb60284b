SELECT * FROM crm_export
