-- Shared definitions over a `trips` relation of the 18 fields: complete rows,
-- parsed times, duration, tip percentage, the quality flag, borough keys, labels.
complete AS (
  SELECT * FROM trips
  WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(pickup_datetime, '%m/%d/%Y %H:%M') END AS pickup_ts,
    CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(dropoff_datetime, '%m/%d/%Y %H:%M') END AS dropoff_ts
  FROM complete
),
measured AS (
  SELECT *,
    date_diff('second', pickup_ts, dropoff_ts) / 60.0 AS trip_duration_min,
    CASE WHEN fare_amount > 0 THEN tip_amount::DOUBLE / fare_amount::DOUBLE * 100 ELSE 0.0 END AS tip_pct
  FROM timed
),
flagged AS (
  SELECT *,
    coalesce(fare_amount > 500 OR fare_amount <= 0 OR trip_distance > 100 OR trip_distance <= 0
      OR passenger_count > 6 OR passenger_count <= 0
      OR (CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END) < 0
      OR total_amount < 0 OR trip_duration_min > 180 OR trip_duration_min < 1, false) AS is_anomaly
  FROM measured
),
fkeyed AS (
  SELECT f.*,
    coalesce(nullif(zp.borough, ''), 'Unknown') AS pu_key,
    coalesce(nullif(zd.borough, ''), 'Unknown') AS do_key,
    zp.zone AS pu_zone_name,
    zp.service_zone AS pu_service_zone
  FROM flagged f
  LEFT JOIN zone_lookup zp ON zp.location_id = f.pu_location_id
  LEFT JOIN zone_lookup zd ON zd.location_id = f.do_location_id
),
keyed AS (SELECT * FROM fkeyed WHERE NOT is_anomaly),
anomalous AS (SELECT * FROM fkeyed WHERE is_anomaly),
labels AS (
  SELECT a.*, l.anomaly_type FROM anomalous a,
  LATERAL (SELECT unnest(list_filter([
      CASE WHEN fare_amount > 500 THEN 'fare_too_high' END,
      CASE WHEN fare_amount <= 0 THEN 'fare_zero_or_negative' END,
      CASE WHEN trip_distance > 100 THEN 'distance_too_high' END,
      CASE WHEN trip_distance <= 0 THEN 'distance_zero_or_negative' END,
      CASE WHEN passenger_count > 6 THEN 'too_many_passengers' END,
      CASE WHEN passenger_count <= 0 THEN 'no_passengers' END,
      CASE WHEN (CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END) < 0 THEN 'negative_tip' END,
      CASE WHEN total_amount < 0 THEN 'negative_total' END,
      CASE WHEN trip_duration_min > 180 THEN 'duration_too_long' END,
      CASE WHEN trip_duration_min < 1 THEN 'duration_too_short' END], lambda x: x IS NOT NULL)) AS anomaly_type) l
)
