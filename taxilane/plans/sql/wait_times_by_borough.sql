SELECT dropoff_borough, avg(wait_seconds) AS average_wait, stddev_samp(wait_seconds) AS "stdDev_wait"
FROM (SELECT dropoff_borough, date_diff('second', dropoff_datetime,
             lead(pickup_datetime) OVER (PARTITION BY hack_license ORDER BY pickup_datetime,
               dropoff_datetime NULLS FIRST, dropoff_borough NULLS FIRST, medallion)) AS wait_seconds
      FROM rides WHERE hack_license IS NOT NULL)
WHERE wait_seconds > 0 AND wait_seconds < 14400 GROUP BY 1
