-- include: message_source trip_stages
SELECT topic_partition, message_offset, pickup_ts, dropoff_ts FROM flagged
