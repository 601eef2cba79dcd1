-- include: message_source trip_stages
SELECT f.topic_partition, f.message_offset, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, kafka_timestamp, pickup_ts, dropoff_ts, trip_duration_min, tip_pct,
  zp.borough AS pu_borough, zp.zone AS pu_zone, zd.borough AS do_borough, zd.zone AS do_zone
FROM flagged f
LEFT JOIN zone_lookup zp ON zp.location_id = f.pu_location_id
LEFT JOIN zone_lookup zd ON zd.location_id = f.do_location_id
WHERE NOT is_anomaly
