-- include: archive_source trip_stages
SELECT isodow(pickup_ts)::INTEGER AS pickup_weekday, hour(pickup_ts)::INTEGER AS pickup_hour, count(*) AS trip_count
FROM keyed WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
