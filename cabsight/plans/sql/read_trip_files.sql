-- include: ingest_source
SELECT * FROM named
