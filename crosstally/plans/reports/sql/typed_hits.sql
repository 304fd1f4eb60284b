-- The hits with their day and metrics typed; null where the text is unreadable.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND date NOT LIKE '0000%'
         THEN try_strptime(replace(date, '-', ''), '%Y%m%d')::DATE END AS date,
    CASE WHEN regexp_full_match(total_events, '[0-9]{1,9}')
         THEN total_events::BIGINT END AS total_events,
    CASE WHEN regexp_full_match(event_value, '[0-9]{1,9}')
         THEN event_value::BIGINT END AS event_value
)
FROM web_hits
