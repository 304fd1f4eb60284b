WITH per_day AS (
    SELECT date, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS loads,
           sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
           coalesce(sum(total_events * copies), 0)::BIGINT AS total_events
    FROM (SELECT *, count(*) AS copies FROM analytics_history GROUP BY ALL)
    WHERE date IS NOT NULL
    GROUP BY date
)
SELECT *, row_count // loads AS repaired_rows, total_events // loads AS repaired_events FROM per_day
