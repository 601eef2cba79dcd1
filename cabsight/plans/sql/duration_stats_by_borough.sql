-- include: archive_source trip_stages
SELECT pu_key AS borough, count(*) AS trip_count, count(trip_duration_min) AS trips_with_duration,
  min(trip_duration_min) AS min_duration_min, max(trip_duration_min) AS max_duration_min,
  avg(trip_duration_min) AS avg_duration_min
FROM keyed GROUP BY 1
