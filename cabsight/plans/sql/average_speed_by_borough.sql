-- include: archive_source trip_stages
SELECT pu_key AS borough, count(*) AS trips_with_duration, sum(trip_distance::DOUBLE) AS total_distance,
  sum(trip_duration_min) / 60.0 AS total_hours,
  CASE WHEN sum(trip_duration_min) <> 0 THEN sum(trip_distance::DOUBLE) / (sum(trip_duration_min) / 60.0) END
    AS avg_speed_mph
FROM keyed WHERE trip_duration_min IS NOT NULL GROUP BY 1
