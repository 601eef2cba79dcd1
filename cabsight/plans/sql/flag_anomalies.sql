-- include: message_source trip_stages
SELECT topic_partition, message_offset, is_anomaly FROM flagged
