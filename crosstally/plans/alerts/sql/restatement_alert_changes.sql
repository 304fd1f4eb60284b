WITH merged AS {{ merge_ad_restatements }}, compared AS (
    SELECT hostname, date, earlier.crm_deals,
           earlier.ads_deals AS ads_before, later.ads_deals AS ads_after,
           earlier.ads_vs_crm AS gap_before, later.ads_vs_crm AS gap_after,
           abs(rtrim(gap_before, '%')::DOUBLE) > 10 AS was_flagged,
           abs(rtrim(gap_after, '%')::DOUBLE) > 10 AS is_flagged
    FROM {{ reconcile_deals }} AS earlier
    JOIN (WITH ad_stats AS (FROM merged) FROM {{ reconcile_deals }}) AS later USING (hostname, date)
)
SELECT hostname, date, if(is_flagged, 'raised', 'cleared') AS outcome, crm_deals,
       ads_before, ads_after, gap_before, gap_after
FROM compared
WHERE was_flagged <> is_flagged
