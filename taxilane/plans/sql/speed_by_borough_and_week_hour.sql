SELECT pickup_borough, CAST((dayofweek(pickup_datetime) + 1) * 24 + hour(pickup_datetime) AS INTEGER) AS pickup_week_hour,
  count(*) AS count, avg(average_speed_kmh) AS avg_speed_kmh
FROM rides GROUP BY ALL
