WITH paid AS {{ paid_site_rows }}, splits AS (
    SELECT hostname, change_date,
           count(*) FILTER (date < change_date) AS rows_before,
           count(*) FILTER (date >= change_date) AS rows_after,
           avg((click_id IS NULL)::INT) FILTER (date < change_date) AS share_before,
           avg((click_id IS NULL)::INT) FILTER (date >= change_date) AS share_after,
           rows_before * rows_after / count(*) * (share_before - share_after) ** 2 AS gain
    FROM (SELECT DISTINCT hostname, date AS change_date FROM paid) JOIN paid USING (hostname)
    GROUP BY hostname, change_date
    HAVING rows_before > 0
)
SELECT *
FROM (SELECT * FROM splits QUALIFY gain >= max(gain) OVER (PARTITION BY hostname) * (1 - 1e-9))
QUALIFY change_date = min(change_date) OVER (PARTITION BY hostname)
