SELECT CAST(floor(fare_amount / 5) AS BIGINT) AS fare_bin, count(*) AS count
FROM rides WHERE rate_code = 1 AND floor(fare_amount / 5) > 10 GROUP BY 1
