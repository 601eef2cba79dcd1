-- include: archive_source trip_stages
SELECT pu_key AS borough, anomaly_type, false AS is_subtotal, count(*) AS count FROM labels GROUP BY 1, 2
UNION ALL
SELECT pu_key, NULL, true, count(*) FROM labels GROUP BY 1
