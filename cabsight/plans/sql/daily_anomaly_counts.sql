-- include: archive_source trip_stages
SELECT CAST(pickup_ts AS DATE) AS pickup_date, anomaly_type, count(*) AS count FROM labels GROUP BY 1, 2
