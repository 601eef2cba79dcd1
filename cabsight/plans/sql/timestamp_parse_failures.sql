-- include: archive_source trip_stages
SELECT 'pickup_datetime' AS field, count(*) FILTER (WHERE pickup_ts IS NULL) AS failed_trips FROM flagged
UNION ALL SELECT 'dropoff_datetime', count(*) FILTER (WHERE dropoff_ts IS NULL) FROM flagged
