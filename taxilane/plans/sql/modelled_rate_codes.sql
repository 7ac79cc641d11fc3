SELECT DISTINCT rate_code FROM rides WHERE rate_code BETWEEN 1 AND 5
