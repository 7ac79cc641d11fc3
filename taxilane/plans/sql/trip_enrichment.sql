SELECT medallion, hack_license, pickup_datetime, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude,
  dropoff_longitude, dropoff_latitude, trip_distance_km, average_speed_kmh, great_circle_distance_km,
  pickup_borough, dropoff_borough
FROM enriched
