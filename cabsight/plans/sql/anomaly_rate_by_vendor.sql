-- include: archive_source trip_stages
SELECT vendor_id, count(*) AS complete_trips, count(*) FILTER (WHERE is_anomaly) AS anomalous_trips,
  (count(*) FILTER (WHERE is_anomaly))::DOUBLE / count(*) AS anomaly_rate
FROM flagged GROUP BY 1
