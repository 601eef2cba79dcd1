-- include: archive_source trip_stages
SELECT pu_location_id, any_value(pu_zone_name) AS zone, any_value(pu_key) AS borough, count(*) AS trip_count
FROM keyed GROUP BY 1
