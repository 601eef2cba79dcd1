-- include: message_source trip_stages
SELECT f.topic_partition, f.message_offset, pickup_ts,
  CASE WHEN pickup_ts < TIMESTAMP '2020-02-15' THEN op.borough WHEN pickup_ts IS NOT NULL THEN np.borough END AS pu_borough,
  CASE WHEN pickup_ts < TIMESTAMP '2020-02-15' THEN op.zone WHEN pickup_ts IS NOT NULL THEN np.zone END AS pu_zone,
  CASE WHEN pickup_ts < TIMESTAMP '2020-02-15' THEN od.borough WHEN pickup_ts IS NOT NULL THEN nd.borough END AS do_borough,
  CASE WHEN pickup_ts < TIMESTAMP '2020-02-15' THEN od.zone WHEN pickup_ts IS NOT NULL THEN nd.zone END AS do_zone
FROM flagged f
LEFT JOIN zone_lookup op ON op.location_id = f.pu_location_id
LEFT JOIN zone_lookup od ON od.location_id = f.do_location_id
LEFT JOIN zone_update np ON np.location_id = f.pu_location_id
LEFT JOIN zone_update nd ON nd.location_id = f.do_location_id
WHERE NOT is_anomaly
