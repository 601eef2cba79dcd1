-- include: archive_source trip_stages
SELECT pu_key AS borough, count(*) AS complete_trips,
  count(*) FILTER (WHERE abs(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0) - (
      coalesce(try_cast(fare_amount AS DECIMAL(18,2)), 0) + coalesce(try_cast(extra AS DECIMAL(18,2)), 0)
    + coalesce(try_cast(mta_tax AS DECIMAL(18,2)), 0) + coalesce(try_cast(tip_amount AS DECIMAL(18,2)), 0)
    + coalesce(try_cast(tolls_amount AS DECIMAL(18,2)), 0)
    + coalesce(try_cast(improvement_surcharge AS DECIMAL(18,2)), 0)
    + coalesce(try_cast(congestion_surcharge AS DECIMAL(18,2)), 0))) > 0.01) AS mismatched_trips
FROM fkeyed GROUP BY 1
