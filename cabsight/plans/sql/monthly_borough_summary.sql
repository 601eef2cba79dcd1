-- include: archive_source trip_stages
SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, pu_key AS borough, count(*) AS trip_count,
  sum(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_revenue,
  avg(trip_distance::DOUBLE) AS avg_distance, avg(trip_duration_min) AS avg_duration_min
FROM keyed GROUP BY 1, 2
