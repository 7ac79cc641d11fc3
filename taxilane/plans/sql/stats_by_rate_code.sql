SELECT rate_code, count(*) AS count FROM rides GROUP BY 1
