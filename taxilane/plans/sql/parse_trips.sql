SELECT medallion, hack_license, pickup_datetime, rate_code, store_and_fwd_flag, dropoff_datetime, passenger_count,
  trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM trips
