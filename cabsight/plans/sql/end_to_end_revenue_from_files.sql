-- include: ingest_source trip_stages
, sums AS (
  SELECT pu_key AS borough,
    sum(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0)) AS rev,
    sum(coalesce(try_cast(fare_amount AS DECIMAL(18,2)), 0)) AS fares,
    sum(coalesce(try_cast(tip_amount AS DECIMAL(18,2)), 0)) AS tips,
    count(*) AS trip_count
  FROM keyed GROUP BY 1
)
SELECT borough, rev::DOUBLE AS total_revenue, fares::DOUBLE AS total_fares, tips::DOUBLE AS total_tips,
  trip_count,
  sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + trip_count) // (2 * trip_count)) / 100.0
    AS avg_revenue_per_trip
FROM sums
