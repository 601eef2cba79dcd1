-- include: archive_source trip_stages
SELECT vendor_id, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS complete_trips,
  count(*) FILTER (WHERE is_anomaly) AS anomalous_trips,
  coalesce(sum(CASE WHEN NOT is_anomaly THEN coalesce(try_cast(total_amount AS DECIMAL(18,2)), 0) END), 0)::DOUBLE
    AS clean_revenue
FROM flagged GROUP BY 1, 2
