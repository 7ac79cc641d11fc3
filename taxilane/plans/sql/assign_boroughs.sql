SELECT medallion, hack_license, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
  dropoff_latitude, pickup_borough, dropoff_borough
FROM tagged
