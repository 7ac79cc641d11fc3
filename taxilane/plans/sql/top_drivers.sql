SELECT metric, CAST(rank AS INTEGER) AS rank, hack_license, value FROM (
  SELECT metric, hack_license, value,
    row_number() OVER (PARTITION BY metric ORDER BY value DESC, hack_license) AS rank
  FROM (
    SELECT hack_license, count(*)::DOUBLE AS "count", sum(taxi_revenue) AS total_revenue, sum(tip_amount) AS total_tips,
      sum(trip_distance_km) AS total_distance_km, sum(trip_time_in_secs)::DOUBLE AS total_duration,
      sum(taxi_revenue) / nullif(CAST(sum(trip_time_in_secs) AS DOUBLE), 0) AS time_efficiency,
      sum(taxi_revenue) / nullif(sum(trip_distance_km), 0) AS distance_efficiency
    FROM rides WHERE hack_license IS NOT NULL GROUP BY 1)
  UNPIVOT (value FOR metric IN (total_revenue, total_tips, total_distance_km, "count", total_duration,
                                time_efficiency, distance_efficiency))
  WHERE value IS NOT NULL)
WHERE rank <= 100
