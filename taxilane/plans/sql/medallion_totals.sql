SELECT medallion, count(*) AS count, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
  sum(trip_distance_km) AS total_distance_km, sum(taxi_revenue) AS total_revenue, sum(tip_amount) AS total_tips,
  sum(fare_amount) AS total_fares, CAST(sum(trip_time_in_secs) AS BIGINT) AS total_duration,
  avg(average_speed_kmh) AS global_average_speed_kmh
FROM rides WHERE medallion IS NOT NULL GROUP BY 1
