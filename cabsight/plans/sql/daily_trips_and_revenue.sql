-- include: archive_source trip_stages
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
  sum(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_revenue,
  sum(coalesce(try_cast(tip_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_tips
FROM keyed GROUP BY 1
