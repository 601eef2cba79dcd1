-- include: archive_source trip_stages
SELECT pu_location_id, date_trunc('hour', pickup_ts)::TIMESTAMP AS hour_start, count(*) AS trip_count,
  count(*) FILTER (WHERE pickup_ts - earlier <= INTERVAL 5 MINUTE OR later - pickup_ts <= INTERVAL 5 MINUTE) AS shareable_trips
FROM (
  SELECT *, lag(pickup_ts) OVER route AS earlier, lead(pickup_ts) OVER route AS later
  FROM (SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
          store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
          tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, pickup_ts
        FROM flagged WHERE NOT is_anomaly AND pickup_ts IS NOT NULL)
  WINDOW route AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts))
GROUP BY ALL
