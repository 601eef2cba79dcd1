-- include: ingest_source
SELECT rejected_column, count(*) AS line_count FROM typed WHERE NOT accepted GROUP BY 1
