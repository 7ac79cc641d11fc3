SELECT coalesce(t.medallion, f.medallion) AS medallion, coalesce(t.hack_license, f.hack_license) AS hack_license,
  coalesce(t.pickup_datetime, f.pickup_datetime) AS pickup_datetime, coalesce(t.n, 0) AS trip_rows,
  coalesce(f.n, 0) AS fare_rows, coalesce(t.n, 0) * coalesce(f.n, 0) AS joined_rows
FROM (SELECT medallion, hack_license, pickup_datetime, count(*) AS n FROM trips
      WHERE medallion IS NOT NULL AND hack_license IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL) t
FULL OUTER JOIN (SELECT medallion, hack_license, pickup_datetime, count(*) AS n FROM fares
      WHERE medallion IS NOT NULL AND hack_license IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL) f
  ON t.medallion = f.medallion AND t.hack_license = f.hack_license AND t.pickup_datetime = f.pickup_datetime
WHERE coalesce(t.n, 0) > 1 OR coalesce(f.n, 0) > 1
