-- Reconciles each site-day afresh at every run after which anything at all has arrived.
WITH runs AS (
    SELECT DISTINCT unnest([day, day + 1]) AS run
    FROM (
        SELECT unnest([date, exported_at::DATE]) AS day FROM crm_export
        UNION SELECT restated_at::DATE FROM ad_restatements
    )
), crm AS (
    SELECT run, hostname, date, count(deal_id) AS crm_deals,
           nullif(count(*) FILTER (click_id IS NULL), 0) AS deals_without_gclid
    FROM {{ paid_site_rows }} JOIN runs ON date < run AND exported_at < run + INTERVAL 6 HOUR
    GROUP BY ALL
), corrections AS (
    SELECT * FROM ad_restatements JOIN runs ON restated_at < run + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY run, date, external_customer_id, campaign_id, ad_group_id, creative_id
        ORDER BY restated_at DESC, restatement_id DESC
    ) = 1
), figures AS (
    SELECT * FROM (FROM ad_stats JOIN runs ON date < run)
    ANTI JOIN corrections
        USING (run, date, external_customer_id, campaign_id, ad_group_id, creative_id)
    UNION ALL BY NAME
    SELECT * FROM corrections
), ads AS (
    SELECT run, coalesce(hostname, '(not set)') AS hostname, date,
           sum(conversions) FILTER (isfinite(conversions)) AS credited
    FROM (SELECT *, external_customer_id AS customer_id FROM figures)
    LEFT JOIN {{ ad_group_sites }} USING (customer_id, campaign_id, ad_group_id)
    GROUP BY ALL
), each_run AS (
    SELECT hostname, date, run, crm_deals, coalesce(ga_deals, 0) AS ga_deals,
           round(coalesce(credited, 0), 6) AS ads_deals, deals_without_gclid,
           round_even((100 - coalesce(credited, 0) / nullif(crm_deals, 0) * 100) * 10, 0) AS tenths
    FROM crm
    LEFT JOIN ads USING (run, hostname, date)
    LEFT JOIN {{ analytics_totals }} USING (hostname, date)
), versions AS (
    SELECT *, [crm_deals, ga_deals, ads_deals, deals_without_gclid] AS figures FROM each_run
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY hostname, date ORDER BY run)
)
SELECT hostname, date, run AS valid_from,
       lead(run) OVER (PARTITION BY hostname, date ORDER BY run) AS valid_to,
       crm_deals, ga_deals, ads_deals, deals_without_gclid,
       coalesce(abs(tenths) > 100, false) AS flagged
FROM versions
