-- Parsed trips and fares, zone edges, borough tags and the joined rides, written
-- independently of the Spark operators. Views: trip_records, fare_records, borough_zones.
trips AS (
  SELECT row_number() OVER () AS tid, medallion, hack_license,
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(pickup_datetime AS TIMESTAMP) END AS pickup_datetime,
    CASE WHEN regexp_full_match(rate_code, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rate_code, ' \t\n\r') AS INTEGER) END AS rate_code,
    store_and_fwd_flag,
    CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(dropoff_datetime AS TIMESTAMP) END AS dropoff_datetime,
    CASE WHEN regexp_full_match(passenger_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(passenger_count, ' \t\n\r') AS INTEGER) END AS passenger_count,
    CASE WHEN regexp_full_match(trip_time_in_secs, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(trip_time_in_secs, ' \t\n\r') AS INTEGER) END AS trip_time_in_secs,
    CASE WHEN regexp_full_match(trip_distance, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(trip_distance, ' \t\n\r') AS DOUBLE) END AS trip_distance,
    CASE WHEN regexp_full_match(pickup_longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(pickup_longitude, ' \t\n\r') AS DOUBLE) END AS pickup_longitude,
    CASE WHEN regexp_full_match(pickup_latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(pickup_latitude, ' \t\n\r') AS DOUBLE) END AS pickup_latitude,
    CASE WHEN regexp_full_match(dropoff_longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(dropoff_longitude, ' \t\n\r') AS DOUBLE) END AS dropoff_longitude,
    CASE WHEN regexp_full_match(dropoff_latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(dropoff_latitude, ' \t\n\r') AS DOUBLE) END AS dropoff_latitude
  FROM trip_records
),
fares AS (
  SELECT medallion, hack_license, vendor_id,
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(pickup_datetime AS TIMESTAMP) END AS pickup_datetime,
    payment_type,
    CASE WHEN regexp_full_match(fare_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(fare_amount, ' \t\n\r') AS DOUBLE) END AS fare_amount,
    CASE WHEN regexp_full_match(surcharge, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(surcharge, ' \t\n\r') AS DOUBLE) END AS surcharge,
    CASE WHEN regexp_full_match(mta_tax, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(mta_tax, ' \t\n\r') AS DOUBLE) END AS mta_tax,
    CASE WHEN regexp_full_match(tip_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(tip_amount, ' \t\n\r') AS DOUBLE) END AS tip_amount,
    CASE WHEN regexp_full_match(tolls_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(tolls_amount, ' \t\n\r') AS DOUBLE) END AS tolls_amount,
    CASE WHEN regexp_full_match(total_amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(total_amount, ' \t\n\r') AS DOUBLE) END AS total_amount
  FROM fare_records
),
fares_rev AS (
  SELECT *, fare_amount + tip_amount AS taxi_revenue FROM fares
),
zone_json AS (
  SELECT feature_pos,
    json_extract_string(feature, '$.properties.borough') AS borough,
    TRY_CAST(json_extract_string(feature, '$.properties.boroughCode') AS INTEGER) AS borough_code,
    CAST(CASE WHEN json_extract_string(feature, '$.geometry.type') = 'Polygon'
              THEN '[' || json_extract(feature, '$.geometry.coordinates')::VARCHAR || ']'
              ELSE json_extract(feature, '$.geometry.coordinates')::VARCHAR END AS JSON)::DOUBLE[][][][] AS geom
  FROM borough_zones
),
zone_polys AS (
  SELECT feature_pos, unnest(geom) AS rings, generate_subscripts(geom, 1) AS poly FROM zone_json
),
zone_rings AS (
  SELECT feature_pos, poly, unnest(rings) AS pts, generate_subscripts(rings, 1) AS ring FROM zone_polys
),
zone_edges AS (
  SELECT feature_pos, poly, ring, pts[i][1] AS x1, pts[i][2] AS y1, pts[i + 1][1] AS x2, pts[i + 1][2] AS y2
  FROM (SELECT *, unnest(range(1, len(pts))) AS i FROM zone_rings)
  UNION ALL
  SELECT feature_pos, poly, ring, pts[len(pts)][1], pts[len(pts)][2], pts[1][1], pts[1][2]
  FROM zone_rings WHERE len(pts) >= 3 AND (pts[len(pts)][1] <> pts[1][1] OR pts[len(pts)][2] <> pts[1][2])
),
edge_boxes AS (
  SELECT *, least(x1, x2) AS minx, greatest(x1, x2) AS maxx, least(y1, y2) AS miny, greatest(y1, y2) AS maxy
  FROM zone_edges
),
ring_area AS (
  SELECT feature_pos, poly, ring, abs(sum(x1 * y2 - x2 * y1)) / 2 AS a FROM zone_edges GROUP BY ALL
),
zone_area AS (
  SELECT feature_pos, sum(CASE WHEN ring = 1 THEN a ELSE -a END) AS area FROM ring_area GROUP BY ALL
),
zone_order AS (
  SELECT z.feature_pos, z.borough, z.borough_code, a.area,
    CAST(row_number() OVER (ORDER BY z.borough_code, a.area DESC, z.feature_pos) AS INTEGER) AS priority
  FROM zone_json z JOIN zone_area a USING (feature_pos)
),
points AS (
  SELECT tid, 'p' AS end_, pickup_longitude AS x, pickup_latitude AS y FROM trips
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  UNION ALL
  SELECT tid, 'd', dropoff_longitude, dropoff_latitude FROM trips
  WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
),
ring_hits AS (
  SELECT p.tid, p.end_, p.x, p.y, e.feature_pos, e.poly, e.ring,
    bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
            AND p.x BETWEEN e.minx AND e.maxx) AS on_ring,
    sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
              AND CASE WHEN e.y2 > e.y1 THEN (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) > 0
                       ELSE (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) < 0 END
             THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM points p JOIN edge_boxes e ON p.y >= e.miny AND p.y <= e.maxy
  GROUP BY ALL
),
poly_state AS (
  SELECT tid, end_, x, y, feature_pos, poly, bool_or(on_ring) AS on_ring,
    bool_or(ring = 1 AND odd) AND NOT bool_or(ring > 1 AND odd) AS inside
  FROM ring_hits GROUP BY ALL
),
point_zone AS (
  SELECT tid, end_, x, y, feature_pos, bool_or(inside) AND NOT bool_or(on_ring) AS held, bool_or(on_ring) AS touches
  FROM poly_state GROUP BY ALL
),
point_label AS (
  SELECT pz.tid, pz.end_, arg_min(o.borough, o.priority) AS label
  FROM point_zone pz JOIN zone_order o USING (feature_pos) WHERE pz.held GROUP BY ALL
),
tagged AS (
  SELECT t.*,
    CASE WHEN t.pickup_longitude IS NULL OR t.pickup_latitude IS NULL THEN NULL ELSE coalesce(pl.label, 'NA') END AS pickup_borough,
    CASE WHEN t.dropoff_longitude IS NULL OR t.dropoff_latitude IS NULL THEN NULL ELSE coalesce(dl.label, 'NA') END AS dropoff_borough
  FROM trips t
  LEFT JOIN point_label pl ON pl.tid = t.tid AND pl.end_ = 'p'
  LEFT JOIN point_label dl ON dl.tid = t.tid AND dl.end_ = 'd'
),
enriched AS (
  SELECT *,
    trip_distance * 1.60934e0 AS trip_distance_km,
    trip_distance * 1.60934e0 / nullif(CAST(trip_time_in_secs AS DOUBLE), 0) * 3600 AS average_speed_kmh,
    12756.274e0 * atan2(
      sqrt(pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)),
      sqrt(1 - (pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))) AS great_circle_distance_km
  FROM tagged
),
rides_all AS (
  SELECT t.medallion, t.hack_license, t.pickup_datetime, t.rate_code, t.store_and_fwd_flag, t.dropoff_datetime,
    t.passenger_count, t.trip_time_in_secs, t.trip_distance, t.pickup_longitude, t.pickup_latitude,
    t.dropoff_longitude, t.dropoff_latitude, t.trip_distance_km, t.average_speed_kmh, t.pickup_borough,
    t.dropoff_borough, t.great_circle_distance_km, f.vendor_id, f.payment_type, f.fare_amount, f.surcharge,
    f.mta_tax, f.tip_amount, f.tolls_amount, f.total_amount, f.taxi_revenue
  FROM enriched t JOIN fares_rev f
    ON t.medallion = f.medallion AND t.hack_license = f.hack_license AND t.pickup_datetime = f.pickup_datetime
),
rule_flags AS (
  SELECT *,
    coalesce(rate_code <> 5, false) AS r_negotiated_rate,
    coalesce(average_speed_kmh < 120, false) AS r_max_speed,
    coalesce(pickup_borough <> 'NA' AND dropoff_borough <> 'NA', false) AS r_inside_zones,
    coalesce(rate_code <> 1 OR great_circle_distance_km < trip_distance_km + 0.5, false) AS r_gps_consistency,
    coalesce(passenger_count > 0, false) AS r_has_passengers,
    coalesce(fare_amount > 0, false) AS r_positive_fare,
    coalesce(trip_time_in_secs < 86400, false) AS r_max_duration,
    coalesce(average_speed_kmh > 1, false) AS r_min_speed
  FROM rides_all
),
rides AS (
  SELECT * EXCLUDE (r_negotiated_rate, r_max_speed, r_inside_zones, r_gps_consistency, r_has_passengers,
                    r_positive_fare, r_max_duration, r_min_speed)
  FROM rule_flags
  WHERE r_negotiated_rate AND r_max_speed AND r_inside_zones AND r_gps_consistency AND r_has_passengers
    AND r_positive_fare AND r_max_duration AND r_min_speed
)
