, chosen AS (
  SELECT row_number() OVER () AS rid, *, floor(pickup_longitude / 0.01::DOUBLE) AS cell_x, floor(pickup_latitude / 0.01::DOUBLE) AS cell_y
  FROM rides WHERE rate_code = 1 AND average_speed_kmh < 70 AND pickup_borough = 'Manhattan' AND dropoff_borough = 'Manhattan'
)
SELECT any_value(a.medallion) AS medallion, any_value(a.hack_license) AS hack_license, any_value(a.pickup_datetime) AS pickup_datetime,
  any_value(a.trip_time_in_secs) AS trip_time_in_secs, count(b.rid) AS recent_rides, avg(b.average_speed_kmh) AS recent_speed_kmh
FROM chosen a LEFT JOIN chosen b
  ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y AND b.dropoff_datetime >= b.pickup_datetime
  AND b.dropoff_datetime < a.pickup_datetime AND b.dropoff_datetime >= a.pickup_datetime - INTERVAL 3600 SECOND
GROUP BY a.rid
