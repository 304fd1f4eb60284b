SELECT date, diff,
       'Yesterday''s CRM export has ' || printf('%.1f%%', diff)
           || ' of the rows of the day before. Please check the integration.' AS message
FROM {{ filter_below_threshold }}
