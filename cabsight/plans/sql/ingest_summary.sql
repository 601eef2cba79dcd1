-- include: ingest_source
SELECT count(*) FILTER (WHERE accepted) AS sent, count(*) FILTER (WHERE NOT accepted) AS skipped FROM typed
