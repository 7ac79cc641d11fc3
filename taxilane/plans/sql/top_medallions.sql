SELECT CAST(rank AS INTEGER) AS rank, medallion, total_distance_km, count FROM (
  SELECT medallion, sum(trip_distance_km) AS total_distance_km, count(*) AS count,
    row_number() OVER (ORDER BY sum(trip_distance_km) DESC, medallion) AS rank
  FROM rides WHERE medallion IS NOT NULL GROUP BY 1 HAVING sum(trip_distance_km) IS NOT NULL)
WHERE rank <= 100
