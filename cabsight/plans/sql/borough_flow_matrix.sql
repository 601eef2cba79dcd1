-- include: archive_source trip_stages
SELECT pu_key AS pu_borough, do_key AS do_borough, count(*) AS trip_count,
  sum(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_revenue,
  avg(trip_distance::DOUBLE) AS avg_distance
FROM keyed GROUP BY 1, 2
