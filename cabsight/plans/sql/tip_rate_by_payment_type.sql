-- include: archive_source trip_stages
SELECT payment_type, count(*) AS trip_count,
  sum(coalesce(try_cast(tip_amount AS DECIMAL(18,2)), 0))::DOUBLE AS total_tips,
  avg(CASE WHEN isnan(tip_pct) THEN NULL ELSE tip_pct END) AS avg_tip_pct
FROM keyed GROUP BY 1
