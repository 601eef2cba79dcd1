-- include: message_source trip_stages
SELECT topic_partition, message_offset, tip_pct FROM flagged
