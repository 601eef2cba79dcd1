-- include: archive_source trip_stages
, r AS (SELECT pu_key AS borough, fare_amount::DOUBLE / trip_distance::DOUBLE AS fpm FROM keyed),
s AS (SELECT borough, count(*) AS trip_count, avg(fpm) AS m, stddev_pop(fpm) AS sd FROM r GROUP BY 1)
SELECT s.borough, s.trip_count, s.m AS mean_fare_per_mile, s.sd AS stddev_fare_per_mile,
  count(*) FILTER (WHERE abs(r.fpm - s.m) > 3 * s.sd) AS outlier_count
FROM s JOIN r USING (borough) GROUP BY 1, 2, 3, 4
