-- include: archive_source trip_stages
, sums AS (
  SELECT pu_location_id, count(*) AS trip_count,
    sum(coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0)) AS rev,
    sum(coalesce(try_cast(tip_amount AS DECIMAL(18,2)), 0)) AS tips
  FROM keyed GROUP BY 1
)
SELECT pu_location_id, trip_count, rev::DOUBLE AS total_revenue, tips::DOUBLE AS total_tips,
  sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + trip_count) // (2 * trip_count)) / 100.0
    AS avg_revenue_per_trip
FROM sums
