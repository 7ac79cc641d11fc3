SELECT pickup_borough, count, 100.0e0 * count / sum(count) OVER () AS percent
FROM (SELECT pickup_borough, count(*) AS count FROM rides WHERE pickup_borough IS NOT NULL GROUP BY 1)
