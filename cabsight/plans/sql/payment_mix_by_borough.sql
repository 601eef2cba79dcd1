-- include: archive_source trip_stages
SELECT pu_key AS borough, payment_type, count(*) AS trip_count,
  count(*) / sum(count(*)) OVER (PARTITION BY pu_key) AS share
FROM keyed GROUP BY 1, 2
