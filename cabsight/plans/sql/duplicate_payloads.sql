WITH ranked AS (
  SELECT topic_partition, message_offset,
    first_value(topic_partition) OVER w AS first_partition,
    first_value(message_offset) OVER w AS first_offset
  FROM trip_messages WHERE payload IS NOT NULL
  WINDOW w AS (PARTITION BY payload ORDER BY broker_ts, topic_partition, message_offset)
)
SELECT * FROM ranked WHERE NOT (topic_partition = first_partition AND message_offset = first_offset)
