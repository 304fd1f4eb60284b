-- What loading every day from the hits would store, with the view still attached.
SELECT date, hostname, event_action, event_label, adwords_customer_id, adwords_campaign_id,
       adwords_ad_group_id, adwords_creative_id, sum(total_events)::BIGINT AS total_events, view_id
FROM {{ conversion_hits }}
GROUP BY ALL
