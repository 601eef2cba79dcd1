-- include: archive_source trip_stages
SELECT pu_key AS borough, count(*) AS trip_count,
  sum(coalesce(try_cast(extra AS DECIMAL(18,2)), 0))::DOUBLE AS total_extra,
  sum(coalesce(try_cast(mta_tax AS DECIMAL(18,2)), 0))::DOUBLE AS total_mta_tax,
  sum(coalesce(try_cast(tolls_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_tolls,
  sum(coalesce(try_cast(improvement_surcharge AS DECIMAL(18,2)), 0))::DOUBLE AS total_improvement_surcharge,
  sum(coalesce(try_cast(congestion_surcharge AS DECIMAL(18,2)), 0))::DOUBLE AS total_congestion_surcharge
FROM keyed GROUP BY 1
