-- include: archive_source trip_stages
SELECT pu_key AS borough, count(*) AS complete_trips, count(*) FILTER (WHERE is_anomaly) AS anomalous_trips,
  (count(*) FILTER (WHERE is_anomaly))::DOUBLE / count(*) AS anomaly_rate
FROM fkeyed GROUP BY 1
