SELECT trip_time_in_secs, trip_distance_km, average_speed_kmh, pickup_borough, dropoff_borough, pickup_latitude,
  pickup_longitude, dropoff_latitude, dropoff_longitude, month, pickup_week_hour, speed_class,
  sin(2 * pi() * pickup_week_hour / max(pickup_week_hour) OVER ()) AS sin_pickup_hour_week,
  cos(2 * pi() * pickup_week_hour / max(pickup_week_hour) OVER ()) AS cos_pickup_hour_week
FROM (
  SELECT *, CAST(month(pickup_datetime) AS INTEGER) AS month,
    CAST((dayofweek(pickup_datetime) + 1) * 24 + hour(pickup_datetime) AS INTEGER) AS pickup_week_hour,
    CAST(floor(average_speed_kmh / 10) AS BIGINT) AS speed_class
  FROM rides
  WHERE rate_code = 1 AND average_speed_kmh < 70 AND pickup_borough = 'Manhattan' AND dropoff_borough = 'Manhattan')
