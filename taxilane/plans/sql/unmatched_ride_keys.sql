SELECT 'trip' AS side, t.medallion, t.hack_license, t.pickup_datetime, t.n AS rows
FROM (SELECT medallion, hack_license, pickup_datetime, count(*) AS n FROM trips GROUP BY ALL) t
WHERE NOT EXISTS (SELECT 1 FROM fares f WHERE f.medallion = t.medallion AND f.hack_license = t.hack_license
                  AND f.pickup_datetime = t.pickup_datetime)
UNION ALL
SELECT 'fare', f.medallion, f.hack_license, f.pickup_datetime, f.n
FROM (SELECT medallion, hack_license, pickup_datetime, count(*) AS n FROM fares GROUP BY ALL) f
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE f.medallion = t.medallion AND f.hack_license = t.hack_license
                  AND f.pickup_datetime = t.pickup_datetime)
