-- include: archive_source trip_stages
SELECT row_number() OVER (ORDER BY count(*) DESC, pu_location_id, do_location_id)::INTEGER AS pair_rank,
  pu_location_id, do_location_id, count(*) AS trip_count
FROM keyed GROUP BY 2, 3
ORDER BY pair_rank LIMIT 20
