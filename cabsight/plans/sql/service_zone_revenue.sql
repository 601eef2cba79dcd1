-- include: archive_source trip_stages
SELECT coalesce(pu_service_zone, 'Unknown') AS service_zone, count(*) AS trip_count,
  sum(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_revenue
FROM keyed GROUP BY 1
