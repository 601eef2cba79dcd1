-- include: archive_source trip_stages
SELECT 'input' AS dataset, (SELECT count(*) FROM trip_archive) AS row_count
UNION ALL SELECT 'complete', (SELECT count(*) FROM flagged)
UNION ALL SELECT 'clean', (SELECT count(*) FROM flagged WHERE NOT is_anomaly)
UNION ALL SELECT 'joined', (SELECT count(*) FROM keyed)
UNION ALL SELECT 'anomalies', (SELECT count(*) FROM flagged WHERE is_anomaly)
