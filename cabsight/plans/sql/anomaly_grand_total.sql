-- include: archive_source trip_stages
SELECT (SELECT count(*) FROM anomalous) AS anomalous_trips, (SELECT count(*) FROM labels) AS label_count
