-- The rows with a readable day and count in all usable files, with the report they are from.
WITH cells AS (
    SELECT view_id, report_date, field_names,
           json_extract_string(unnest(report_rows), '$[*]') AS cell
    FROM {{ parsed_report_files }}
    WHERE usable
), texts AS (
    SELECT cell[list_position(field_names, 'ga:date')] AS date,
           cell[list_position(field_names, 'ga:hostname')] AS hostname,
           cell[list_position(field_names, 'ga:eventAction')] AS event_action,
           cell[list_position(field_names, 'ga:eventLabel')] AS event_label,
           cell[list_position(field_names, 'ga:adwordsCustomerID')] AS adwords_customer_id,
           cell[list_position(field_names, 'ga:adwordsCampaignID')] AS adwords_campaign_id,
           cell[list_position(field_names, 'ga:adwordsAdGroupID')] AS adwords_ad_group_id,
           cell[list_position(field_names, 'ga:adwordsCreativeID')] AS adwords_creative_id,
           cell[list_position(field_names, 'ga:totalEvents')] AS total_events,
           view_id, report_date
    FROM cells
), typed AS (
    SELECT * REPLACE (
        try_strptime(replace(date, '-', ''), '%Y%m%d')::DATE AS date,
        try_cast(total_events AS BIGINT) AS total_events
    )
    FROM texts
    WHERE regexp_full_match(date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
      AND regexp_full_match(total_events, '[0-9]{1,9}')
)
SELECT * FROM typed WHERE date IS NOT NULL
