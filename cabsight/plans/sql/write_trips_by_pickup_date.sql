-- include: archive_source trip_stages
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS row_count FROM keyed GROUP BY 1
