-- The trip archive as the `trips` relation.
trips AS (SELECT * FROM trip_archive),
