SELECT CAST(floor(pickup_longitude / 0.001e0) AS BIGINT) AS cell_x,
  CAST(floor(pickup_latitude / 0.001e0) AS BIGINT) AS cell_y, count(*) AS count
FROM rides WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL GROUP BY 1, 2
