SELECT r.fare_amount AS cost, r.rate_code, r.trip_time_in_secs AS duration, r.trip_distance_km AS distance,
  f.intercept + f.coeff_seconds * r.trip_time_in_secs + f.coeff_km * r.trip_distance_km AS prediction,
  pow(r.fare_amount - (f.intercept + f.coeff_seconds * r.trip_time_in_secs + f.coeff_km * r.trip_distance_km), 2)
    AS squared_error
FROM rides r JOIN (SELECT rate_code AS "rateCode",
  CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept, CASE WHEN ok THEN b1 END AS coeff_seconds,
  CASE WHEN ok THEN b2 END AS coeff_km, n AS rows
FROM (SELECT *, (s22 * s1y - s12 * s2y) / nullif(det, 0) AS b1, (s11 * s2y - s12 * s1y) / nullif(det, 0) AS b2,
        n >= 3 AND s11 > 0 AND s22 > 0 AND det > 1e-10 * s11 * s22 AS ok
      FROM (SELECT *, s11 * s22 - s12 * s12 AS det FROM (
        SELECT rate_code, count(*) AS n, avg(trip_time_in_secs) AS m1, avg(trip_distance_km) AS m2, avg(fare_amount) AS my,
          covar_pop(trip_time_in_secs, trip_time_in_secs) AS s11, covar_pop(trip_distance_km, trip_distance_km) AS s22,
          covar_pop(trip_time_in_secs, trip_distance_km) AS s12, covar_pop(trip_time_in_secs, fare_amount) AS s1y,
          covar_pop(trip_distance_km, fare_amount) AS s2y
        FROM rides WHERE rate_code BETWEEN 1 AND 5 AND fare_amount IS NOT NULL AND trip_time_in_secs IS NOT NULL
          AND trip_distance_km IS NOT NULL GROUP BY 1)))) f ON f."rateCode" = r.rate_code
WHERE f.intercept IS NOT NULL AND r.trip_time_in_secs IS NOT NULL AND r.trip_distance_km IS NOT NULL
