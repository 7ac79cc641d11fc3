, ends AS (
  SELECT *, greatest(pickup_datetime, coalesce(dropoff_datetime, pickup_datetime)) AS ride_end FROM rides
),
starts AS (
  SELECT *, max(ride_end) OVER (PARTITION BY hack_license ORDER BY pickup_datetime
                                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS last_end
  FROM ends
),
numbered AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift_seq
  FROM (
    SELECT *, (last_end IS NULL OR pickup_datetime >= last_end + INTERVAL 14400 SECOND)
              AND row_number() OVER (PARTITION BY hack_license, pickup_datetime) = 1 AS opens
    FROM starts)
)
SELECT hack_license, CAST(shift_seq AS BIGINT) AS shift_seq, min(pickup_datetime) AS shift_start, max(ride_end) AS shift_end,
  count(*) AS rides, sum(trip_distance_km) AS total_distance_km, sum(taxi_revenue) AS total_revenue,
  CAST(sum(trip_time_in_secs) AS BIGINT) AS total_duration
FROM numbered GROUP BY hack_license, shift_seq
