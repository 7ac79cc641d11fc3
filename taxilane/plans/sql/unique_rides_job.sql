, single_trips AS (
  SELECT medallion, hack_license, pickup_datetime FROM (SELECT DISTINCT * EXCLUDE (tid) FROM trips) GROUP BY ALL HAVING count(*) = 1
),
single_fares AS (
  SELECT medallion, hack_license, pickup_datetime FROM (SELECT DISTINCT * FROM fares) GROUP BY ALL HAVING count(*) = 1
)
SELECT DISTINCT r.* FROM rides r
SEMI JOIN single_trips USING (medallion, hack_license, pickup_datetime)
SEMI JOIN single_fares USING (medallion, hack_license, pickup_datetime)
