SELECT t.medallion, t.hack_license, t.pickup_datetime, t.pickup_longitude, t.pickup_latitude,
  z.feature_pos, o.borough
FROM point_zone z JOIN trips t ON t.tid = z.tid JOIN zone_order o ON o.feature_pos = z.feature_pos
WHERE z.end_ = 'p' AND z.held
