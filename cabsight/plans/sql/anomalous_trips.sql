-- include: message_source trip_stages
SELECT topic_partition, message_offset, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, kafka_timestamp, pickup_ts, dropoff_ts, trip_duration_min, tip_pct,
  is_anomaly
FROM flagged WHERE is_anomaly
