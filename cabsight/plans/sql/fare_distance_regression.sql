-- include: archive_source trip_stages
, m AS (
  SELECT pu_key AS borough, count(*) AS trip_count, var_pop(trip_distance::DOUBLE) AS vx,
    var_pop(fare_amount::DOUBLE) AS vy, covar_pop(trip_distance::DOUBLE, fare_amount::DOUBLE) AS cxy,
    avg(trip_distance::DOUBLE) AS mx, avg(fare_amount::DOUBLE) AS my
  FROM keyed GROUP BY 1
)
SELECT borough, trip_count,
  CASE WHEN trip_count >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
  CASE WHEN trip_count >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN trip_count >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m
