WITH cells AS (
    SELECT property_id, date, field, coalesce(content IN ('', '0'), true) AS is_blank
    FROM crm_export UNPIVOT INCLUDE NULLS (
        content FOR field IN (deal_id, source, utm_source, google_client_id, click_id, url)
    )
), days AS (
    SELECT property_id, date, field, count(*) AS row_count, count(*) FILTER (is_blank) AS blanks
    FROM cells
    GROUP BY ALL
), compared AS (
    SELECT days.*, sum(earlier.row_count) AS earlier_rows, sum(earlier.blanks) AS earlier_blanks
    FROM days JOIN days AS earlier USING (property_id, field)
    WHERE earlier.date BETWEEN days.date - 14 AND days.date - 1
    GROUP BY ALL
)
SELECT property_id, date, row_count, field, blanks / row_count AS blank_share,
       earlier_blanks / earlier_rows AS usual_share,
       sqrt(abs(2 * (
           list_sum([n * ln(greatest(n, 1)) FOR n IN [
               blanks, row_count - blanks, earlier_blanks, earlier_rows - earlier_blanks, all_rows
           ]]) - list_sum([n * ln(greatest(n, 1)) FOR n IN [
               row_count, earlier_rows, all_blanks, all_rows - all_blanks
           ]])
       ))) AS score
FROM (
    SELECT *, row_count + earlier_rows AS all_rows, blanks + earlier_blanks AS all_blanks
    FROM compared
)
WHERE blank_share - usual_share > 0.2 AND score > 4
