WITH days AS (
    SELECT hostname, date, abs(rtrim(ads_vs_crm, '%')::DOUBLE) AS gap,
           abs(crm_deals - ads_deals) AS at_stake
    FROM {{ reconcile_deals }}
)
SELECT tolerance, flagged_days,
       flagged_days - (
           SELECT count(*)
           FROM days
           JOIN days AS before ON before.hostname = days.hostname AND before.date = days.date - 1
           WHERE days.gap > tolerance AND before.gap > tolerance
       ) AS incidents,
       deals_at_stake,
       deals_at_stake / (SELECT nullif(sum(at_stake), 0) FROM days) AS covered_share
FROM (
    SELECT tolerance, count(gap) AS flagged_days, coalesce(sum(at_stake), 0) AS deals_at_stake
    FROM unnest([5, 10, 15, 20, 30, 50, 75]::DOUBLE[]) AS tried (tolerance)
    LEFT JOIN days ON gap > tolerance
    GROUP BY ALL
)
