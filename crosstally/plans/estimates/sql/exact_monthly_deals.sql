-- The true figures that approx_distinct_deals estimates.
SELECT hostname, month_start, count(*) AS row_count, count(DISTINCT deal_id) AS deals
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {{ paid_site_rows }})
WHERE deal_id IS NOT NULL
GROUP BY month_start, ROLLUP (hostname)
