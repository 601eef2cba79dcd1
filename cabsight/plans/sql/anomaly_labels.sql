-- include: message_source trip_stages
SELECT topic_partition, message_offset, anomaly_type, pu_key AS borough FROM labels
