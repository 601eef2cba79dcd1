-- include: message_source trip_stages
SELECT topic_partition, message_offset, trip_duration_min FROM flagged
