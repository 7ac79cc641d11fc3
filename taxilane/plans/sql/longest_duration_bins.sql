SELECT CAST(floor(CAST(trip_time_in_secs AS DOUBLE) / 30) AS BIGINT) AS duration_class, avg(tip_amount) AS avg_tip_amount, avg(trip_time_in_secs) AS avg_trip_time_in_secs, avg(trip_distance_km) AS avg_trip_distance_km, avg(taxi_revenue) AS avg_taxi_revenue, count(*) AS count, CAST(sum(trip_time_in_secs) AS BIGINT) AS sum_trip_time_in_secs, sum(trip_distance_km) AS sum_trip_distance_km, sum(taxi_revenue) AS sum_taxi_revenue, CAST(sum(passenger_count) AS BIGINT) AS sum_passengers
FROM rides WHERE CAST(floor(CAST(trip_time_in_secs AS DOUBLE) / 30) AS BIGINT) IS NOT NULL GROUP BY 1
ORDER BY duration_class DESC LIMIT 5
