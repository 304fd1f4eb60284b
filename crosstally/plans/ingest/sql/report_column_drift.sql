WITH files AS (
    SELECT *, [
        'ga:date', 'ga:hostname', 'ga:eventAction', 'ga:eventLabel', 'ga:adwordsCustomerID',
        'ga:adwordsCampaignID', 'ga:adwordsAdGroupID', 'ga:adwordsCreativeID', 'ga:totalEvents'
    ] AS expected
    FROM {{ parsed_report_files }}
    WHERE usable
), fields AS (
    SELECT *, unnest(list_distinct(expected || field_names)) AS field FROM files
)
SELECT view_id, field,
       CASE WHEN NOT list_contains(expected, field) THEN 'unknown'
            WHEN NOT list_contains(field_names, field) THEN 'missing'
            WHEN len(list_filter(field_names, lambda name: name = field)) > 1 THEN 'repeated'
       END AS fault,
       count(*) AS files, sum(len(report_rows))::BIGINT AS row_count,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM fields
WHERE fault IS NOT NULL
GROUP BY ALL
