, moves AS (
  SELECT dropoff_borough, next_pickup_borough, date_diff('second', dropoff_datetime, next_pickup) AS wait_seconds
  FROM (SELECT dropoff_borough, dropoff_datetime, lead(pickup_datetime) OVER w AS next_pickup, lead(pickup_borough) OVER w AS next_pickup_borough
        FROM rides WHERE hack_license IS NOT NULL
        WINDOW w AS (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime NULLS FIRST,
                     dropoff_borough NULLS FIRST, medallion, pickup_borough))
)
SELECT dropoff_borough, next_pickup_borough, count(*) AS count,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY dropoff_borough) AS percent, avg(wait_seconds) AS average_wait
FROM moves WHERE wait_seconds > 0 AND wait_seconds < 14400
GROUP BY dropoff_borough, next_pickup_borough
