-- include: archive_source trip_stages
, coded AS (
  SELECT list_filter([
      CASE WHEN coalesce(fare_amount, 0) > 500 THEN 'fare_too_high' END,
      CASE WHEN coalesce(fare_amount, 0) <= 0 THEN 'fare_zero_or_negative' END,
      CASE WHEN coalesce(trip_distance, 0) > 100 THEN 'distance_too_high' END,
      CASE WHEN coalesce(trip_distance, 0) <= 0 THEN 'distance_zero_or_negative' END,
      CASE WHEN coalesce(passenger_count, 0) > 6 THEN 'too_many_passengers' END,
      CASE WHEN coalesce(passenger_count, 0) <= 0 THEN 'no_passengers' END,
      CASE WHEN NOT isnan(coalesce(tip_amount, 0)) AND coalesce(tip_amount, 0) < 0 THEN 'negative_tip' END,
      CASE WHEN coalesce(total_amount, 0) < 0 THEN 'negative_total' END,
      CASE WHEN coalesce(trip_duration_min, 0) > 180 THEN 'duration_too_long' END,
      CASE WHEN coalesce(trip_duration_min, 0) > 0 AND coalesce(trip_duration_min, 0) < 1
           THEN 'duration_too_short' END], lambda x: x IS NOT NULL) AS l
  FROM anomalous
)
SELECT 'Unknown' AS borough, anomaly_type, count(*) AS count
FROM (SELECT unnest(CASE WHEN len(l) = 0 THEN ['unknown_anomaly'] ELSE l END) AS anomaly_type FROM coded)
GROUP BY 1, 2
