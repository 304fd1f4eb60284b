-- The CRM export with the host of each landing URL.
SELECT *, nullif(regexp_extract(
    url,
    '^[\s\v]*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s\v]*)',
    1
), '') AS hostname
FROM crm_export
