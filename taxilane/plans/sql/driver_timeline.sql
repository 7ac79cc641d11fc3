SELECT hack_license,
  row_number() OVER (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime NULLS FIRST,
                     dropoff_borough NULLS FIRST, medallion) AS ride_seq,
  pickup_datetime, dropoff_datetime, medallion, dropoff_borough
FROM rides WHERE hack_license IS NOT NULL
