-- include: archive_source trip_stages
SELECT pu_key AS borough, hour(pickup_ts)::INTEGER AS pickup_hour, count(*) AS trip_count,
  avg(trip_duration_min) AS avg_duration_min
FROM keyed WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
