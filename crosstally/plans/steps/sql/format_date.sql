SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date) FROM analytics_history
