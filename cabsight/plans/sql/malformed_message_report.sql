-- include: message_source trip_stages
, fates AS (
  SELECT CASE WHEN o.payload IS NULL THEN 'null_payload'
              WHEN NOT o.ok THEN 'unparseable'
              WHEN c.message_offset IS NULL THEN 'incomplete'
              ELSE 'complete' END AS category
  FROM obj o LEFT JOIN complete c
    ON c.topic_partition = o.topic_partition AND c.message_offset = o.message_offset
),
names AS (SELECT unnest(['null_payload', 'unparseable', 'incomplete', 'complete']) AS category)
SELECT n.category, count(f.category) AS message_count
FROM names n LEFT JOIN fates f USING (category) GROUP BY 1
