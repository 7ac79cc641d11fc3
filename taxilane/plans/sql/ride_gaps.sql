SELECT hack_license, ride_seq, dropoff_borough, date_diff('second', dropoff_datetime, next_pickup) AS wait_seconds
FROM (SELECT hack_license, dropoff_borough, dropoff_datetime,
        row_number() OVER w AS ride_seq, lead(pickup_datetime) OVER w AS next_pickup
      FROM rides WHERE hack_license IS NOT NULL
      WINDOW w AS (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime NULLS FIRST,
                   dropoff_borough NULLS FIRST, medallion))
WHERE next_pickup IS NOT NULL
