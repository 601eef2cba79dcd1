-- include: archive_source trip_stages
SELECT role, location_id, count(*) AS trip_count FROM (
  SELECT 'pickup' AS role, pu_location_id AS location_id FROM flagged
  UNION ALL SELECT 'dropoff', do_location_id FROM flagged
) r WHERE location_id NOT IN (SELECT location_id FROM zone_lookup WHERE location_id IS NOT NULL)
GROUP BY 1, 2
