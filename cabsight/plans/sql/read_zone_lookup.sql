SELECT location_id AS zone_location_id, borough, zone AS zone_name, service_zone FROM zone_lookup
