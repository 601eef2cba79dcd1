-- include: message_source trip_stages
SELECT date_trunc('hour', pickup_ts) AS window_start, count(*) AS trip_count
FROM keyed WHERE pickup_ts IS NOT NULL GROUP BY 1
