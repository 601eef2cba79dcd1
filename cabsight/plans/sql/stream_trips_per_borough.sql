-- include: message_source trip_stages
SELECT pu_key AS borough, count(*) AS trip_count FROM keyed GROUP BY 1
