SELECT medallion, hack_license, pickup_datetime, pickup_longitude, pickup_latitude FROM trips t
WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM point_zone z WHERE z.tid = t.tid AND z.end_ = 'p' AND (z.held OR z.touches))
