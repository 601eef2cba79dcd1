-- include: archive_source trip_stages
SELECT pu_key AS borough, anomaly_type, count(*) AS count FROM labels GROUP BY 1, 2
