, runs AS (
  SELECT hack_license, medallion, pickup_datetime AS s, dropoff_datetime AS e FROM rides WHERE dropoff_datetime > pickup_datetime
),
instants AS (
  SELECT hack_license, t, lead(t) OVER (PARTITION BY hack_license ORDER BY t) AS until
  FROM (SELECT hack_license, s AS t FROM runs UNION SELECT hack_license, e FROM runs)
),
in_use AS (
  SELECT i.hack_license, i.t, i.until, count(DISTINCT r.medallion) AS taxis
  FROM instants i JOIN runs r ON r.hack_license = i.hack_license AND r.s <= i.t AND r.e > i.t GROUP BY ALL
),
peaks AS (
  SELECT hack_license, max(taxis) AS peak_taxis, sum(CASE WHEN taxis >= 2 THEN date_diff('second', t, until) ELSE 0 END) AS shared_seconds
  FROM in_use GROUP BY hack_license
),
peak_starts AS (
  SELECT hack_license, min(t) AS peak_start FROM in_use JOIN peaks USING (hack_license) WHERE taxis = peak_taxis GROUP BY hack_license
)
SELECT hack_license, count(*) AS rides, count(DISTINCT medallion) AS taxis, coalesce(any_value(peak_taxis), 0) AS peak_taxis,
  any_value(peak_start) AS peak_start, CAST(coalesce(any_value(shared_seconds), 0) AS BIGINT) AS shared_seconds
FROM rides LEFT JOIN peaks USING (hack_license) LEFT JOIN peak_starts USING (hack_license) GROUP BY hack_license
