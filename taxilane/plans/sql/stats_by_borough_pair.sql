SELECT pickup_borough, dropoff_borough, avg(tip_amount) AS avg_tip_amount, avg(trip_time_in_secs) AS avg_trip_time_in_secs, avg(trip_distance_km) AS avg_trip_distance_km, avg(taxi_revenue) AS avg_taxi_revenue, count(*) AS count, CAST(sum(trip_time_in_secs) AS BIGINT) AS sum_trip_time_in_secs, sum(trip_distance_km) AS sum_trip_distance_km, sum(taxi_revenue) AS sum_taxi_revenue
FROM rides WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY 1, 2
